"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles.
Two fingerprints that differ in few bits must nearly agree in at least one of a few
segments. Every fingerprint is therefore listed in one table per segment, under the
segment's value and under all values in a small Hamming ball around it; fingerprints that
meet in a table are compared in full.

Equal fingerprints are merged before the search. Fingerprints that meet are joined by a
spanning forest instead of all their pairs, and a value shared by very many fingerprints is
dealt over several tasks in pairs of blocks, so a large group of near copies neither lands
in one task nor grows with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import Words, load, slices, stored, word_pieces
from vitalstat.operators.components import connected_components

#: Fingerprints of one table value that are compared by one task; more are dealt in blocks.
BLOCK_ROWS = 200_000
#: Up to so many fingerprints are compared pair by pair, larger groups by a search.
_SMALL_RUN = 16
#: Bytes of text whose shingle hashes are taken apart at once; each bit takes a few bytes then.
_BITS_SLICE = 512 << 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _ones(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text and bit: how many of its shingle hashes have the bit set."""
    out = np.zeros((len(first) - 1, 64), np.int64)
    some = np.diff(first) > 0
    if some.any():
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out[some] = np.add.reduceat(bits, first[:-1][some], axis=0, dtype=np.int64)
    return out


def _shingle_ones(words: Words, shingle: int, seed: int, goes_on: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles of each text and their set bits; a short text is one unless it ``goes_on``."""
    digest = xxhash.xxh64_intdigest
    data, starts, ends = words.spaced()
    text = _LOWER[data].tobytes()
    counts = np.diff(words.first)
    shingles = np.where(counts >= shingle, counts - shingle + 1, 0 if goes_on else np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    rows = np.repeat(np.arange(len(counts)), shingles)
    begin = words.first[rows] + np.arange(first[-1]) - first[rows]
    last = begin + np.minimum(shingle, counts[rows]) - 1
    spans = zip(starts[begin].tolist(), ends[last].tolist())
    hashes = np.fromiter((digest(text[a:b], seed) for a, b in spans), np.uint64, int(first[-1]))
    return shingles, _ones(hashes, first)


def _long_text_ones(text: pa.Array, shingle: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a single text in pieces that share ``shingle - 1`` words."""
    total, ones = np.zeros(1, np.int64), np.zeros((1, 64), np.int64)
    for words, goes_on in word_pieces(text, _BITS_SLICE, shingle - 1):
        more, bits = _shingle_ones(words, shingle, seed, goes_on)
        total, ones = total + more, ones + bits
    return total, ones


def _fingerprints(shingle: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=_BITS_SLICE):
                text = part.column("text")
                if part.num_rows == 1 and text.nbytes > 2 * _BITS_SLICE:
                    counts, ones = _long_text_ones(text, shingle, seed)
                else:
                    counts, ones = _shingle_ones(Words(text), shingle, seed)
                major = (ones * 2 > counts[:, None]).astype(np.uint8)
                prints = np.packbits(major, axis=1, bitorder="little").view("<u8").reshape(-1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row of ``docs``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprints(shingle, seed), "doc_id long, fingerprint long")


def _segments(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, bits, radius) of each segment; the radii leave no pair within ``max_bits`` apart."""
    bounds = [64 * i // segments for i in range(segments + 1)]
    radii = [(max_bits + 1 + segments - 1 - i) // segments - 1 for i in range(segments)]
    return [(a, b - a, radius) for a, b, radius in zip(bounds, bounds[1:], radii) if radius >= 0]


def _ball(value: Column, bits: int, radius: int) -> Column:
    """``value`` and what up to ``radius`` flips from 0 to 1 make of it.

    Of two values one flip apart, one has a 0 where the other has a 1, so flips in one
    direction are enough for them to meet; for larger radii both directions are needed.
    """
    out = F.array(value)
    for _ in range(radius):
        flips = F.array(*(F.lit(1 << i).cast("long") for i in range(bits)))
        step = F.flatten(F.transform(out, lambda v: F.transform(flips, lambda f: (
            v.bitwiseOR(f) if radius == 1 else v.bitwiseXOR(f)))))
        out = F.array_distinct(F.concat(out, step))
    return out


def _tables(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Every fingerprint under each table value it is found by."""

    def listed(segment: int, shift: int, bits: int, radius: int) -> Column:
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
        return F.transform(_ball(value, bits, radius),
                           lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))

    entries = [listed(i, *segment) for i, segment in enumerate(_segments(max_bits, segments))]
    return prints.select("fingerprint", F.inline(F.concat(*entries)))


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected: each fingerprint is reached once."""
    unseen = np.unique(prints)
    while len(unseen):
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            one = reached.pop()
            near = np.bitwise_count(unseen ^ one) <= max_bits
            if near.any():
                found, unseen = unseen[near], unseen[~near]
                reached.extend(found)
                yield np.full(len(found), one), found


def _links(max_bits: int):
    """Links among the fingerprints of each table value; rows arrive sorted by value."""

    def among(prints: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.diff(np.append(begins, len(prints)))
        left = np.repeat(np.where(sizes <= _SMALL_RUN, begins + sizes, 0), sizes)
        for step in range(1, _SMALL_RUN):
            at = np.flatnonzero(np.arange(len(prints)) + step < left)
            a, b = prints[at], prints[at + step]
            near = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
            yield a[near], b[near]
        for i in np.flatnonzero(sizes > _SMALL_RUN):
            yield from _forest(prints[begins[i]:begins[i] + sizes[i]], max_bits)

    def links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        segment, value, block, prints = (np.concatenate(x) for x in zip(*parts))
        new = (np.diff(segment) != 0) | (np.diff(value) != 0) | (np.diff(block) != 0)
        found = [*among(prints, np.concatenate([[0], np.flatnonzero(new) + 1]))]
        src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []  # rows of a value that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            part = tuple(np.asarray(batch.column(c)) for c in ("segment", "value", "block"))
            part += (np.asarray(batch.column("fingerprint")).view(np.uint64),)
            last = np.flatnonzero((part[0] != part[0][-1]) | (part[1] != part[1][-1]) | (part[2] != part[2][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if held and (cut or any(held[-1][i][-1] != part[i][0] for i in range(3))):
                yield links([*held, tuple(x[:cut] for x in part)])
                held = []
            elif cut:
                yield links([tuple(x[:cut] for x in part)])
            held.append(tuple(x[cut:] for x in part))
        if held:
            yield links(held)

    return run


def near_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values in ``fingerprint``. Two fingerprints end up in one
    connected component exactly if a chain of steps of at most ``max_bits`` bits joins them.
    Fewer segments make more table entries but fewer chance meetings: three suit up to some
    hundred million fingerprints, two suit more.
    """
    tables = _tables(prints, max_bits, segments)
    crowded = stored(tables.groupBy("segment", "value").agg(F.count("*").alias("n"))
                     .where(F.col("n") > BLOCK_ROWS)
                     .select("segment", "value", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")),
                     "crowded-fingerprints")
    # A row of block b goes to every pair of blocks that has b in it.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    dealt = (tables.join(crowded, ["segment", "value"], "left")
             .select("segment", "value", F.explode(pairs).alias("block"), "fingerprint"))
    return (dealt.repartition("segment", "value", "block")
            .sortWithinPartitions("segment", "value", "block")
            .mapInArrow(_links(max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = 4, shingle: int = 4, seed: int = 42,
                          segments: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints at most
    ``max_bits`` apart leads to, the row's own included. Shingles are ``shingle`` consecutive
    words, repeats included, with A-Z in lower case; a shorter text is one shingle. Null texts
    and texts without words have the fingerprint zero and are linked like any other. Rows
    without an id take part; their component is null if none of its rows has an id. Repeated
    rows come back as often as they are there. An empty table gives an empty result. ``segments``
    is explained at :func:`near_fingerprints`.
    """
    prints = stored(fingerprints(docs, shingle, seed), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    links = near_fingerprints(distinct.select("fingerprint"), max_bits, segments)
    groups = connected_components(distinct.select("fingerprint"), links, "fingerprint", "group")
    least = (distinct.join(groups, "fingerprint").groupBy("group").agg(F.min("least_id").alias("component_id")))
    named = groups.join(least, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all ``documents``: 4-word shingles, at most 4 bits apart."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"), max_bits=4, shingle=4)
