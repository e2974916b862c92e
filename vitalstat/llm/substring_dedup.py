"""Remove passages that repeat an earlier document word for word.

Reference blocks of ``(width + 1) // 2`` words, cut without overlap from every document, are
indexed by hash and probed with every rolling window of the same length. Any passage of
``width`` words contains one whole reference block of its own document, so a passage that
also stands elsewhere always has a block that is hit. Only around hit blocks are the full
windows of ``width`` words compared; overlapping ones join into maximal repeats.

Documents are dealt into groups and hash space into ranges. A group sends each range its
distinct hashes in packed form and gets back those that matter, so a passage that stands in
a third of all documents costs one entry per group, and no task sees all its copies. Windows
are compared by a 64-bit hash of their words' 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.packing import contains, joined, pack, pack_sorted, ranges, unpack, unpack_sorted
from vitalstat.llm.texts import Words, load, slices, window_hashes

#: Bits of a block's hash. Blocks only choose what is compared in full, so few suffice.
BLOCK_BITS = 48
GROUPS_PER_PARTITION = 4


def _blocks(hashes: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(hashes, width) >> np.uint64(64 - BLOCK_BITS)


def _fits(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each window start: whether the window ends in the same text, and its place there."""
    count = max(0, len(words.starts) - width + 1)
    rows = words.rows()
    return rows[:count] == rows[width - 1:], (np.arange(len(rows)) - words.first[rows])[:count]


def _piece(**columns: list) -> pa.Table:
    kinds = {"doc_group": pa.int32(), "hash_range": pa.int32()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.binary())) for k, v in columns.items()})


def _block_sets(block: int, count: int):
    """Per document group: the hashes of all rolling windows and of the reference blocks."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        rolling, reference = [], []
        for part in slices(docs):
            words = Words(part.column("text"))
            fits, place = _fits(words, block)
            found = _blocks(words.hashes(), block)
            rolling.append(found[fits])
            reference.append(found[fits & (place % block == 0)])
        rolling, reference = np.sort(joined(rolling)), np.unique(joined(reference))
        # A second occurrence tells that a block is repeated; further ones add nothing.
        rolling = rolling[np.concatenate([np.ones(min(2, len(rolling)), bool), rolling[2:] != rolling[:-2]])]
        own = {i: pack_sorted(reference[at]) for i, at in ranges(reference, BLOCK_BITS, count)}
        sets = [(i, pack_sorted(rolling[at]), own.get(i)) for i, at in ranges(rolling, BLOCK_BITS, count)]
        return _piece(doc_group=[key[0].as_py()] * len(sets), hash_range=[s[0] for s in sets],
                      rolling=[s[1] for s in sets], reference=[s[2] for s in sets])

    return run


def _hit_blocks(pieces: pa.Table) -> pa.Table:
    """Per hash range: the reference blocks of each document group that stand elsewhere too."""
    found = np.sort(joined(unpack_sorted(x) for x in pieces.column("rolling").to_pylist()))
    repeated = np.unique(found[1:][found[1:] == found[:-1]])
    groups, hits = [], []
    for group, data in zip(pieces.column("doc_group").to_pylist(), pieces.column("reference").to_pylist()):
        if data is not None:
            own = unpack_sorted(data)
            own = own[contains(repeated, own)[0]]
            if len(own):
                groups.append(group)
                hits.append(pack_sorted(own))
    return _piece(doc_group=groups, hits=hits)


def _least_owners(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the least and the greatest id of each."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1]]))
    if not len(begins):
        return hashes, ids, ids
    return hashes[begins], np.minimum.reduceat(ids, begins), np.maximum.reduceat(ids, begins)


def _ids(part: pa.Table, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of each word: its document's id in an unsigned order, and whether there is one."""
    column = part.column("doc_id")
    ids = np.asarray(column.fill_null(0), dtype=np.int64).astype(np.uint64) ^ np.uint64(1 << 63)
    rows = words.rows()
    return ids[rows], np.asarray(column.is_valid())[rows]


def _window_sets(block: int, width: int, count: int):
    """Per document group: all windows around hit blocks, with the least id that has each."""

    def run(key: tuple, docs: pa.Table, hits: pa.Table) -> pa.Table:
        repeated = np.sort(joined(unpack_sorted(x) for x in hits.column("hits").to_pylist()))
        hashes, owners = [], []
        for part in slices(docs) if len(repeated) else ():
            words = Words(part.column("text"))
            own = words.hashes()
            fits, place = _fits(words, block)
            at = np.flatnonzero(fits & (place % block == 0))
            at = at[contains(repeated, _blocks(own, block)[at])[0]]
            near = np.zeros(len(own) + 1, np.int32)
            # Two blocks at the start of a text can have the same first window.
            np.add.at(near, np.maximum(at - (width - block), words.first[words.rows()[at]]), 1)
            np.subtract.at(near, at + 1, 1)
            fits, _ = _fits(words, width)
            ids, known = _ids(part, words)
            chosen = np.flatnonzero((np.cumsum(near)[:len(fits)] > 0) & fits & known[:len(fits)])
            hashes.append(window_hashes(own, width)[chosen])
            owners.append(ids[chosen])
        hashes, least, most = _least_owners(joined(hashes), joined(owners))
        out = []
        for i, at in ranges(hashes, 64, count):
            base = least[at].min()
            several = (most[at] > least[at]).astype(np.uint64)
            out.append((i, pack_sorted(hashes[at]), int(base).to_bytes(8, "little")
                        + pack((least[at] - base) << np.uint64(1) | several)))
        return _piece(doc_group=[key[0].as_py()] * len(out), hash_range=[x[0] for x in out],
                      hashes=[x[1] for x in out], owners=[x[2] for x in out])

    return run


def _owners(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    coded = unpack(data[8:])
    return (coded >> np.uint64(1)) + np.uint64(int.from_bytes(data[:8], "little")), coded & np.uint64(1) > 0


def _first_owners(pieces: pa.Table) -> pa.Table:
    """Per hash range: for each document group, its windows that an earlier document has."""
    hashes = [unpack_sorted(x) for x in pieces.column("hashes").to_pylist()]
    owners = [_owners(x) for x in pieces.column("owners").to_pylist()]
    every, least, _ = _least_owners(joined(hashes), joined(x for x, _ in owners))
    out = []
    for group, own, (ids, several) in zip(pieces.column("doc_group").to_pylist(), hashes, owners):
        first = least[contains(every, own)[1]]
        repeats = (first < ids) | several
        if repeats.any():
            base = first[repeats].min()
            out.append((group, pack_sorted(own[repeats]),
                        int(base).to_bytes(8, "little") + pack((first[repeats] - base) << np.uint64(1))))
    return _piece(doc_group=[x[0] for x in out], hashes=[x[1] for x in out], owners=[x[2] for x in out])


def _kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(keep)
    rows = words.rows()[kept]
    step = np.zeros(len(words.data) + 1, np.int8)
    step[words.starts[kept]] += 1
    step[words.ends[kept]] -= 1
    chosen = np.cumsum(step, dtype=np.int8)[:-1] > 0
    gaps = words.ends[kept[:-1]][rows[1:] == rows[:-1]]
    chosen[gaps] = True
    data = words.data.copy()
    data[gaps] = ord(" ")
    offsets = np.concatenate([[0], np.cumsum(chosen)])[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[chosen]))


def _spans(words: Words, gone: np.ndarray) -> pa.Array:
    """Per text: the maximal runs of removed words as [first, end) word numbers."""
    rows = words.rows()
    same = np.concatenate([np.zeros(min(1, len(rows)), bool), rows[1:] == rows[:-1]])
    before = np.concatenate([np.zeros(min(1, len(gone)), bool), gone[:-1]]) & same
    after = np.concatenate([gone[1:] & same[1:], np.zeros(min(1, len(gone)), bool)])
    begins, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
    base = words.first[rows[begins]]
    pairs = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int64)),
                                        pa.array((ends - base).astype(np.int64))], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first).astype(np.int32)), pairs)


RESULT = "doc_id long, n_words long, removed array<struct<first: long, end: long>>, kept_text string"


def _removal(width: int):
    """Per document group: drop the words of windows that an earlier document has."""

    def run(key: tuple, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        hashes = joined(unpack_sorted(x) for x in repeats.column("hashes").to_pylist())
        first = joined(_owners(x)[0] for x in repeats.column("owners").to_pylist())
        order = np.argsort(hashes)
        hashes, first = hashes[order], first[order]
        out = []
        for part in slices(docs):
            words = Words(part.column("text"))
            gone = np.zeros(len(words.starts) + 1, np.int32)
            if len(hashes):
                fits, _ = _fits(words, width)
                ids, known = _ids(part, words)
                found, at = contains(hashes, window_hashes(words.hashes(), width))
                hit = np.flatnonzero(found & fits & known[:len(fits)] & (first[at] < ids[:len(fits)]))
                gone[hit] += 1
                gone[hit + width] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            out.append(pa.table({"doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(words.first)),
                                 "removed": _spans(words, gone), "kept_text": _kept_text(words, ~gone)}))
        return pa.concat_tables(out)

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop every word covered by ``width`` consecutive words that an earlier document also has.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Documents with
    a smaller ``doc_id`` are earlier; windows are judged on the texts as given, not on what is
    left of them. One row per input row comes back: the number of words, the removed word
    ranges (maximal, end exclusive) and the kept words joined by single spaces.

    Null and empty texts have no words. A row without ``doc_id`` is returned unchanged and is
    nobody's earlier document. Repeated rows share an id, so neither is earlier than the other.
    An empty table gives an empty result.
    """
    block = (width + 1) // 2
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_groups = partitions * GROUPS_PER_PARTITION
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(doc_groups)).cast("int").alias("doc_group"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = (texts.groupBy("doc_group")
            .applyInArrow(_block_sets(block, partitions),
                          "doc_group int, hash_range int, rolling binary, reference binary")
            .groupBy("hash_range").applyInArrow(_hit_blocks, "doc_group int, hits binary"))
    repeats = (texts.groupBy("doc_group").cogroup(hits.groupBy("doc_group"))
               .applyInArrow(_window_sets(block, width, partitions),
                             "doc_group int, hash_range int, hashes binary, owners binary")
               .groupBy("hash_range").applyInArrow(_first_owners, "doc_group int, hashes binary, owners binary"))
    return (texts.groupBy("doc_group").cogroup(repeats.groupBy("doc_group"))
            .applyInArrow(_removal(width), RESULT))


def run_remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 13 words removed from all ``documents``: counts and a digest of the rest."""
    out = remove_repeated_passages(load(spark, tables_dir, "documents"), width=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
