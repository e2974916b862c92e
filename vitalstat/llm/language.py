"""Language identification by nearest centroid.

A text becomes a vector of letter trigrams, weighted by TF-IDF and scaled to length one. Each
language is described by the centroids of a few clusters of its training texts, because one
language covers several styles (prose, tables, shouting). A text gets the language of the
centroid with the greatest cosine; one that is further from every centroid than training texts,
or pieces of them, that say as much ever are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.llm.texts import SLICE_BYTES, load, slices, utf8_bytes

#: Trigrams are hashed into so many columns.
FEATURES = 1 << 14
UNDETERMINED = "und"
_ROWS_AT_ONCE = 32
#: Training texts of one length (within a factor of two) that are needed to know how far is too far.
_LENGTH_SAMPLE = 40
#: Short texts are rare, so pieces of these lengths are cut from the first characters of training texts.
_PIECE_LENGTHS = [12 << i for i in range(8)]
_PIECES_PER_LENGTH = 1000
_CUT_FROM = 4096
#: Sums over texts are kept in whole multiples of one part in so many, so their order does not matter.
_UNIT = 1 << 24

# Letters are told apart without case; bytes of other scripts stand for themselves, and
# everything that is no letter counts as a space.
_CODES = np.zeros(256, np.uint8)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


def _columns(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The column of every three neighbouring codes, and which of them are no mere spaces."""
    a, b, c = (codes[i:len(codes) - 2 + i].astype(np.uint32) for i in range(3))
    grams = (a * np.uint32(31 * 31) + b * np.uint32(31) + c) * np.uint32(2654435761)
    return (grams >> np.uint32(18)).astype(np.int32), (a | b | c) > 0


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram counts of each text, one row per text; texts are padded with a space."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    codes = np.zeros(len(data) + 2 * len(offsets), np.uint8)
    at = np.arange(len(data), dtype=np.int32) + 2 * rows
    codes[at + 1] = _CODES[data]
    columns, letters = _columns(codes)
    counted = letters[at]
    counts = np.bincount((rows * FEATURES + columns[at])[counted], minlength=(len(offsets) - 1) * FEATURES)
    return counts.reshape(-1, FEATURES)


def _long_text_trigrams(data: np.ndarray) -> np.ndarray:
    """The same for one long text, a part of it at a time."""
    codes = np.concatenate([np.zeros(1, np.uint8), _CODES[data], np.zeros(1, np.uint8)])
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), SLICE_BYTES):
        columns, letters = _columns(codes[start:start + SLICE_BYTES + 2])
        counts += np.bincount(columns[letters], minlength=FEATURES)
    return counts[None]


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts of consecutive texts, a bounded number of rows at a time."""
    for part in slices(pa.table({"text": texts})):
        data, offsets = utf8_bytes(part.column("text"))
        if len(offsets) == 2 and len(data) > SLICE_BYTES:
            yield _long_text_trigrams(data)
            continue
        for start in range(0, len(offsets) - 1, _ROWS_AT_ONCE):
            own = offsets[start:start + _ROWS_AT_ONCE + 1]
            yield _trigrams(data[own[0]:own[-1]], own - own[0])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Weights, centroids with their language, and the least cosine expected by text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts, dtype=np.float32) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each row of trigram counts: best centroid, its cosine, and if it is too far."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        return best, score, score < self.least[_length_class(counts)]


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Length by distinct trigrams, as a text that repeats itself says no more than a short one."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _pieces(texts: list[str]) -> Iterator[str]:
    """Pieces of each length, spread evenly over the texts."""
    for size in _PIECE_LENGTHS:
        cuts = [(text, at) for text in texts for at in range(0, len(text) - size + 1, size)]
        for text, at in cuts[::len(cuts) // _PIECES_PER_LENGTH + 1]:
            yield text[at:at + size]


def _clusters(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one by k-means on cosines, started from mutually distant rows."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                    for i, c in enumerate(centroids)]))
    return centroids


def train(labelled: DataFrame, per_language: int = 250, clusters: int = 4, slack: float = 0.3) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of ``labelled``.

    Of each language the ``per_language`` distinct texts with the smallest hashes are used, or all
    if there are fewer; they are turned into vectors on the executors, and only these and the
    first characters come to the driver, once per text. Rows without text or language are ignored. A text is
    rejected if its cosine is below ``slack`` times the lowest one among training texts, and
    pieces cut from them, of about its length. Without any labelled text the model knows no
    language and calls every text ``und``.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    texts = hashed.select("lang", "hash").distinct().withColumn("slot", F.pmod("hash", F.lit(8)))
    for parts in (["lang", "slot"], ["lang"]):  # a language with most of the texts is dealt out first
        smallest = Window.partitionBy(*parts).orderBy("hash")
        texts = texts.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= per_language)
    chosen = {(r["lang"], r["hash"]) for r in texts.collect()}
    if not chosen:
        return LanguageModel(np.ones(FEATURES, np.float32), np.empty((0, FEATURES)), [], np.zeros(64))
    keys = labelled.sparkSession.createDataFrame(sorted(chosen), "lang string, hash long")
    sample = hashed.join(F.broadcast(keys), ["lang", "hash"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = []
            for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("hash").to_pylist())):
                if key not in seen:
                    seen.add(key)
                    new.append(i)
            batch = batch.take(pa.array(new, pa.int64()))
            at = 0
            for counts in _counts(batch.column("text")):
                columns = [np.flatnonzero(row) for row in counts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(at, len(counts)),
                     batch.column("hash").slice(at, len(counts)),
                     pa.array(columns, pa.list_(pa.int32())),
                     pa.array([row[c] for row, c in zip(counts, columns)], pa.list_(pa.int32())),
                     pc.utf8_slice_codeunits(batch.column("text").slice(at, len(counts)), 0, _CUT_FROM)],
                    ["lang", "hash", "columns", "counts", "start"])
                at += len(counts)

    found = sample.mapInArrow(vectors, "lang string, hash long, columns array<int>, counts array<int>, start string")
    found = found.dropDuplicates(["lang", "hash"]).toArrow()  # copies in several tasks
    counts = np.zeros((found.num_rows, FEATURES), np.float32)
    for i, (columns, values) in enumerate(zip(found.column("columns"), found.column("counts"))):
        counts[i, columns.values.to_numpy()] = values.values.to_numpy()
    names = np.array(found.column("lang").to_pylist())
    order = np.lexsort([found.column("hash").to_numpy(), names])  # rows arrive in any order
    counts, names = counts[order], names[order]
    starts = found.column("start").take(order).to_pylist()
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(idf, np.empty((0, FEATURES)), [], np.zeros(64))
    unit = model.vectors(counts)
    parts = {name: _clusters(unit[names == name], clusters) for name in sorted(set(names.tolist()))}
    model.centroids = np.concatenate([*parts.values()]).astype(np.float32)
    model.languages = [name for name, part in parts.items() for _ in part]
    measured = [(model.nearest(part)[1], _length_class(part))
                for part in chain([counts], _counts(pa.array(_pieces(starts), pa.string())))]
    score, length = (np.concatenate(x) for x in zip(*measured))
    for i in range(1, len(model.least)):
        known = score[length == i]
        model.least[i] = slack * known.min() if len(known) >= _LENGTH_SAMPLE else model.least[i - 1]
    return model


def average(labelled: DataFrame) -> LanguageModel:
    """A model with one centroid for each language, the mean of all its texts in ``labelled``.

    It reads ``text`` and ``lang`` of every row twice, for the weights and for the means, and keeps
    sums only. It rejects no text. Rows without text or language are ignored.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")

    def summed(vectors: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
        """For each language and column the sum of what ``vectors`` makes of trigram counts, in whole units."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {}
            for batch in batches:
                names, at = np.array(batch.column("lang").to_pylist(), dtype=object), 0
                for counts in _counts(batch.column("text")):
                    own, at = names[at:at + len(counts)], at + len(counts)
                    here = sorted(set(own.tolist()))
                    members = np.stack([own == name for name in here]).astype(np.float32)
                    for name, total in zip(here, members @ vectors(counts).astype(np.float32)):
                        found[name] = found.get(name, 0) + np.rint(total.astype(float) * _UNIT).astype(np.int64)
            for name, total in found.items():
                columns = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(columns), pa.string()), pa.array(columns), pa.array(total[columns])],
                    ["lang", "column", "total"])

        return (rows.mapInArrow(sums, "lang string, column long, total long").groupBy("lang", "column")
                .agg(F.sum("total").alias("total")).toArrow())

    used = summed(lambda counts: counts > 0)
    languages = sorted(set(used.column("lang").to_pylist()))
    texts = np.bincount(used.column("column").to_numpy(), used.column("total").to_numpy() / _UNIT, FEATURES)
    model = LanguageModel((np.log((1 + rows.count()) / (1 + texts)) + 1).astype(np.float32),
                          np.zeros((len(languages), FEATURES)), languages, np.zeros(64))
    if languages:
        means = summed(model.vectors)
        at = [languages.index(name) for name in means.column("lang").to_pylist()]
        model.centroids[at, means.column("column").to_numpy()] = means.column("total").to_numpy()
        model.centroids = _unit(model.centroids).astype(np.float32)
    return model


def identify(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct ``lang``, ``score`` (0 to 1), ``rejected`` for each text.

    Null texts and texts without letters are ``und`` with score 0 and are not rejected:
    there is no language to doubt.
    """
    column = F.col(text) if isinstance(text, str) else text
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                        F.lit(False).alias("rejected"))
    languages = pa.array(model.languages)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [model.nearest(counts) for counts in _counts(texts)]
        best, score, far = (np.concatenate(x) for x in zip(*found))
        return pa.StructArray.from_arrays([languages.take(pa.array(best)), pa.array(score), pa.array(far)],
                                          ["lang", "score", "rejected"])

    found = nearest(column)
    readable = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(readable, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(readable, found["score"]).otherwise(0.0).alias("score"),
                    (readable & found["rejected"]).alias("rejected"))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of all, by its id alone."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``, learnt from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.rejected")
