"""Helpers for columns of whole texts inside Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are found and hashed with array operations on the UTF-8 bytes of
many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vitalstat.sources.tables import run_folder

#: Bytes of text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor does not repeat the steps before,
    and Spark plans joins by the true size of the table.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive row ranges of a batch whose texts hold about ``max_bytes`` each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows in them; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _placed(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each byte that depends on its place too."""
    return mix((places.astype(np.uint64) << np.uint64(8) | letters) + np.uint64(_MULTIPLIER))


class Words:
    """The words of a slice of texts: byte ranges, 64-bit hashes and the rows they belong to.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row ``i`` are those
    from ``first[i]`` up to ``first[i + 1]``.
    """

    _STEP = 1 << 18

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.offsets = utf8_bytes(texts)
        size = len(self.data)
        inside = ~_SPACE[self.data]
        edges = np.zeros(size + 1, bool)  # between two bytes of different rows
        edges[self.offsets] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edges[1:-1]
        stops[:-1] &= ~inside[1:] | edges[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word: the sum of one number for each byte at its place in the word.

        The numbers are spread over all 64 bits, so no pattern of letters makes two words collide.
        """
        out = np.zeros(len(self.starts), np.uint64)
        word = 0
        while word < len(out):
            at = int(self.starts[word])
            stop = max(word + 1, int(np.searchsorted(self.ends, at + self._STEP, side="right")))
            if stop == word + 1:  # maybe a very long word, taken in parts
                for start in range(at, int(self.ends[word]), self._STEP):
                    part = self.data[start:min(start + self._STEP, int(self.ends[word]))]
                    out[word] += _placed(part, np.arange(start - at, start - at + len(part))).sum()
            else:
                lengths = self.ends[word:stop] - self.starts[word:stop]
                first = np.cumsum(lengths) - lengths
                places = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
                letters = self.data[np.repeat(self.starts[word:stop], lengths) + places]
                out[word:stop] = np.add.reduceat(_placed(letters, places), first)
            word = stop
        return mix(out)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def spaced(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words, each followed by one space, and where each starts and ends in that."""
        lengths = self.ends - self.starts
        starts = np.cumsum(lengths + 1) - (lengths + 1)
        out = np.full(int((lengths + 1).sum()), ord(" "), np.uint8)
        letters = self.data[~_SPACE[self.data]]
        out[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
        return out, starts, starts + lengths


def word_pieces(text: pa.Array, size: int, shared: int) -> Iterator[tuple[Words, bool]]:
    """The words of one long text in pieces of about ``size`` bytes, and whether a piece is not the first.

    Pieces end between words. Each starts with the last ``shared`` words of the one before.
    """
    data, _ = utf8_bytes(text)
    start = 0
    while True:
        step = size
        while True:
            stop = start + step
            while stop < len(data) and not _SPACE[data[stop]]:
                stop += 1
            piece = data[start:stop].tobytes()
            words = Words(pa.array([piece], pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
            if stop >= len(data) or len(words.starts) > shared:
                break
            step *= 2  # a few very long words
        yield words, start > 0
        if stop >= len(data):
            return
        start += int(words.starts[len(words.starts) - shared]) if shared else stop - start


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes, in order."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = (out ^ words[i:i + count]) * np.uint64(_MULTIPLIER)
        out ^= out >> np.uint64(32)
    return mix(out)
