"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items and documents are sets of shingles of five words. An item counts as contained if the
document holds at least a given share of the item's shingles, however long the document is.
Items are partitioned by size; within a partition each item is represented by its smallest
shingle hashes, as many as an item of that size can miss plus one. A document that contains
the item must then hold at least one of them, so the sketches find every such document and
let nearly all others go. What they find is verified against the shingles themselves.

All work is done by Spark's own functions. Sketches and candidates are written tables, so
Spark knows their size when it plans the joins: it broadcasts a small benchmark and shuffles
for a large one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import load, stored

SHINGLE = 5


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _per_shingle(words: str, of: Callable[[Column], Column]) -> Column:
    """``of(start)`` for the start of every shingle; fewer words make up one shingle."""
    count = F.size(words)
    starts = F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - SHINGLE, F.lit(0))))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), of)


def _shingle_hashes(words: str) -> Column:
    return _per_shingle(words, lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE))))


def _shingle_texts(words: str) -> Column:
    return F.array_distinct(_per_shingle(words, lambda i: F.array_join(F.slice(F.col(words), i + 1, SHINGLE), " ")))


def item_sketches(items: DataFrame, share: float = 0.8) -> DataFrame:
    """``item_id``, ``hash``: the smallest shingle hashes of each item.

    An item of ``n`` shingles may miss ``floor(n * (1 - share))`` of them. Each size partition
    spans a factor of two and keeps one hash more than its largest items may miss.
    """
    hashes = items.select("item_id", _words("text").alias("words")).select(
        "item_id", F.array_sort(F.array_distinct(_shingle_hashes("words"))).alias("hashes"))
    partition = F.floor(F.log2(F.size("hashes").cast("double"))).cast("int")
    largest = F.pow(F.lit(2.0), partition + 1) - 1
    kept = F.floor(largest * (1 - share) + 1e-9).cast("int") + 1
    return (hashes.where((F.size("hashes") > 0) & F.col("item_id").isNotNull())
            .select("item_id", F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash")))


def find_contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document contains the item, with ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. ``containment`` is the share of the item's distinct shingles that the
    document has. Words are runs of letters and digits without regard to case. An item of
    fewer than five words is one shingle and is found only where it is the whole text. Null
    and empty texts contain nothing and are contained in nothing; rows without an id are left
    out. Repeated rows give one pair. Empty tables give an empty result.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share!r}")
    items = items.select("item_id", "text")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    sketches = stored(item_sketches(items, share), "benchmark-sketches")
    hashes = docs.select("doc_id", _words("text").alias("words")).select(
        "doc_id", F.explode(_shingle_hashes("words")).alias("hash"))
    candidates = stored(hashes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "benchmark-candidates")
    wanted = items.select("item_id", _words("text").alias("words")).select(
        "item_id", _shingle_texts("words").alias("item_shingles"))
    held = (docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", _words("text").alias("words"))
            .select("doc_id", _shingle_texts("words").alias("doc_shingles")))
    shared = F.size(F.array_intersect("item_shingles", "doc_shingles"))
    return (held.join(candidates, "doc_id").join(wanted, "item_id")
            .select("doc_id", "item_id", (shared / F.size("item_shingles")).alias("containment"))
            .where(F.col("containment") >= share - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns.

    Each row is judged by its own text, also if it has no id or shares it with other texts.
    """
    row = F.xxhash64("doc_id", "text")
    pairs = find_contained_items(docs.select(row.alias("doc_id"), "text"), items, share)
    found = stored(pairs.select(F.col("doc_id").alias("contaminated_row")).distinct(), "contaminated")
    return docs.join(found, row == F.col("contaminated_row"), "left_anti")


def run_find_contained_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` of which a document of ``documents`` has four fifths or more."""
    return find_contained_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
