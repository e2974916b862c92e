"""Exact deduplication of whole texts with Patricia tries.

Texts are dealt by length and content hash. Inside a task, full byte strings go into a
compressed radix trie whose terminal nodes hold the owner of a text and the number of its
copies, so texts count as equal only if every byte is. Rows arrive sorted by length and hash,
so all copies of a text come together. A trie therefore takes in the texts of one range after
another until it holds ``TRIE_BYTES``; then it is complete, its owners are written out and the
next range starts afresh. What has not been reached yet waits in Spark's sort, on disk if need be.

Copies are first collapsed where they are read. A text that makes up a third of all rows
thus sends one row per input batch through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstat.llm.texts import load, slices


#: Bytes of distinct texts that one trie takes in; a longer text has one of its own.
TRIE_BYTES = 4 << 20


def _common_prefix(a: bytes, b: bytes) -> int:
    """Length of the shared start, by halving instead of byte by byte."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings with a value each; chains of single children share one edge."""

    def __init__(self) -> None:
        self._edges: dict[int, list] = {}  # first byte: [label, node]
        self.value = None

    def insert(self, text: bytes, value: object, merge: Callable) -> bool:
        """Store ``value`` at ``text``, or ``merge(old, value)`` if the text is there already; whether it is new."""
        node = self
        while text:
            edge = node._edges.get(text[0])
            if edge is None:
                leaf = PatriciaTrie()
                node._edges[text[0]] = [text, leaf]
                node, text = leaf, b""
                break
            shared = _common_prefix(edge[0], text)
            if shared < len(edge[0]):
                fork = PatriciaTrie()
                fork._edges[edge[0][shared]] = [edge[0][shared:], edge[1]]
                edge[:] = [edge[0][:shared], fork]
            node, text = edge[1], text[shared:]
        new = node.value is None
        node.value = value if new else merge(node.value, value)
        return new

    def values(self) -> Iterator:
        nodes = [self]
        while nodes:
            node = nodes.pop()
            if node.value is not None:
                yield node.value
            nodes.extend(child for _, child in node._edges.values())


def _owner_rows(greatest: bool):
    """Collapse equal texts; all rows with one length and hash follow each other.

    A terminal value is (rank of the id, copies, batch, row). Rows without an id lose to any
    other; of rows with the same id the first one read stays.
    """

    def merge(old: tuple, new: tuple) -> tuple:
        best = new if new[0] > old[0] else old
        return (best[0], old[1] + new[1], *best[2:])

    def emit(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        by_batch: dict[int, list[tuple]] = {}
        for owner in done:
            by_batch.setdefault(id(owner[2]), []).append(owner)
        for owners in by_batch.values():
            rows = owners[0][2].take(pa.array([o[3] for o in owners]))
            yield rows.set_column(rows.schema.get_field_index("copies"), "copies",
                                  pa.array([o[1] for o in owners], pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, trie, held = None, PatriciaTrie(), 0
        for batch in batches:
            done: list[tuple] = []
            ids = batch.column("id").to_pylist()
            copies = batch.column("copies").to_pylist()
            texts = batch.column("body").cast(pa.binary())
            keys = zip(batch.column("length").to_pylist(), batch.column("hash").to_pylist())
            for i, own in enumerate(keys):
                if own != key and held >= TRIE_BYTES:
                    done.extend(trie.values())
                    trie, held = PatriciaTrie(), 0
                key = own
                rank = (ids[i] is not None, (ids[i] or 0) * (1 if greatest else -1))
                if trie.insert(texts[i].as_py(), (rank, copies[i], batch, i), merge):
                    held += own[0]
            yield from emit(done)
        yield from emit(list(trie.values()))

    def run_unsorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "body", 4 << 20)):
            order = np.lexsort([np.asarray(batch.column("hash")), np.asarray(batch.column("length"))])
            yield from run(iter([batch.take(pa.array(order))]))

    return run, run_unsorted


def keep_one_per_text(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row for each distinct text, with all its columns and ``group_size``.

    ``docs`` needs ``doc_id`` (integer) and ``text``. ``keep`` says whether the row with the
    ``smallest`` or the ``greatest`` id stays. Null texts equal the empty text. Rows without an
    id stay only if no copy has one; of repeated rows with one id, one stays. An input column
    named ``group_size`` is replaced. An empty table gives an empty result.
    """
    if keep not in ("smallest", "greatest"):
        raise ValueError(f"keep must be 'smallest' or 'greatest', not {keep!r}")
    names = [c for c in docs.columns if c != "group_size"]
    body = F.coalesce(F.col("text"), F.lit(""))
    # Columns travel under their position, so that no name of the input can clash.
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), body.alias("body"),
                       F.octet_length(body).alias("length"), F.xxhash64(body).alias("hash"),
                       F.lit(1).cast("long").alias("copies"),
                       *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names) if c != "text"),
                       F.col("text").isNull().alias("is_null"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    run, run_unsorted = _owner_rows(keep == "greatest")
    owners = (rows.mapInArrow(run_unsorted, schema)
              .repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(run, schema))
    text = F.when(~F.col("is_null"), F.col("body"))
    return owners.select(*((text if c == "text" else F.col(f"c{i}")).alias(c) for i, c in enumerate(names)),
                         F.col("copies").alias("group_size"))


def duplicate_report(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays.

    Rows follow the rules of :func:`keep_one_per_text`. Texts are named by their SHA-256.
    Exactly one row of a group is ``kept``, also where rows are repeated with the same id.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256")
    owners = keep_one_per_text(docs.select("doc_id", "text"), keep).select(
        digest, F.col("doc_id").alias("keep_id"), "group_size")
    # Repeated rows are counted before the join and dealt out again after it.
    rows = docs.select("doc_id", digest).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("repeats"))
    return (rows.join(owners, "text_sha256")
            .select("doc_id", "keep_id", "group_size", "text_sha256",
                    F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    "text_sha256"))


def run_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all ``documents``; the row with the greatest id of each group stays."""
    return duplicate_report(load(spark, tables_dir, "documents"), keep="greatest")
