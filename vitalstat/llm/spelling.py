"""Groups of spelling variants: words one letter apart, each led to the more frequent form.

Words that differ by one letter agree in their first half or in their last, so the vocabulary is
dealt out by halves. Within a task, words that share a half are looked up in a bit-sliced index:
for every position and letter one bit for each word that has it there. All words are compared
with all others at once, letter by letter. One set of bits holds the words that agree so far, and
three more those with one letter replaced, one more or one less; the last two go on with the
positions shifted by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstat.llm.texts import slices, stored

#: Letters from A to Z and the accented ones of western European languages.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Words with one half in common that are compared in one go; more are dealt in pairs of blocks.
BLOCK_WORDS = 2048
_INDEX_LETTERS = 1 << 20


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are runs of letters with A-Z in lower case and at least ``min_length`` code points.
    Null texts have none. Words are counted where they are read, so a word that makes up a third
    of all texts sends one row per task through the shuffle.
    """
    found = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts: Counter[str] = Counter()
                for text in part.column("text").to_pylist():
                    # The bytes' own lower() only knows A-Z.
                    plain = (text or "").encode().lower().decode()
                    counts.update(map(re.Match.group, found.finditer(plain)))
                long = {word: n for word, n in counts.items() if len(word) >= min_length}
                yield pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                                                 ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves() -> Column:
    """What a word is found by: its first and last half, beside equally long words and longer ones.

    ``size`` is the length of the shorter word of a pair. Both cut their halves by it, so they
    agree in one of them if they are a letter apart.
    """
    def keys(size: Column) -> Column:
        head = F.floor(size / 2).cast("int")
        return F.array(F.struct(size.alias("size"), F.lit(False).alias("last"), F.substring("word", F.lit(1), head).alias("half")),
                       F.struct(size.alias("size"), F.lit(True).alias("last"), F.right("word", size - head).alias("half")))

    length = F.char_length("word")
    return F.concat(keys(length), keys(length - 1))


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of places in ``words`` whose words differ by one letter more, less or other."""
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    _, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    end = codes[letters == 0][:1] if (letters == 0).any() else np.array([codes.max() + 1])
    # A word is followed by empty places, which agree with each other.
    codes = np.concatenate([codes, np.full((len(words), 2), end)], axis=1).astype(np.int32)
    symbols = np.arange(codes.max() + 1)[:, None]
    wide = -(-len(words) // 64) * 64

    def has(position: int) -> np.ndarray:
        """For each letter the bits of the words that have it at ``position``."""
        bits = np.zeros((len(symbols), wide), bool)
        if 0 <= position < codes.shape[1]:
            bits[:, :len(words)] = codes[:, position] == symbols
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    same = np.full((len(words), wide // 64), ~np.uint64(0))
    other, more, less = (np.zeros_like(same) for _ in range(3))
    before, here, after = has(-1), has(0), has(1)
    for i in range(codes.shape[1] - 1):
        letter = codes[:, i]
        more = (more | same) & after[letter]
        less = (less & before[letter]) | same
        other = (other & here[letter]) | same
        same = same & here[letter]
        before, here, after = here, after, has(i + 2)
    near = (other | more | less) & ~same
    rows, column = np.nonzero(near)
    bits = np.unpackbits(near[rows, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    first, second = rows[at], column[at] * 64 + bit
    real = second < len(words)
    return first[real], second[real]


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word how many near ones share a half with it, and the most frequent of them.

    Rows arrive sorted by half and, within it, by falling frequency and then by word.
    """
    names = ["size", "last", "half", "block"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
        size, last = rows.column("size").to_numpy(), rows.column("last").to_numpy()
        own = rows.column("own").to_numpy()
        length = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.flatnonzero(_changes(rows, names)) + 1])
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
        a, b = one_letter_apart(words)
        # Each pair counts once: under its shorter length, its first half if that agrees, and
        # where halves are dealt in blocks, in the task of exactly these two blocks.
        head = [w[:s // 2] for w, s in zip(words, size.tolist())]
        block = rows.column("block").to_numpy()
        kept = (group[a] == group[b]) & (np.minimum(length[a], length[b]) == size[a])
        kept &= ~last[a] | np.array([head[i] != head[j] for i, j in zip(a.tolist(), b.tolist())], bool)
        kept &= (own[a] != own[b]) | (block[a] == own[a] * (rows.column("blocks").to_numpy()[a] + 1))
        a, b = a[kept], b[kept]
        near, first, count = np.unique(a, return_index=True, return_counts=True)
        best = b[first]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in near.tolist()], pa.string()), pa.array(count.astype(np.int64)),
             pa.array(counts[best]), pa.array([words[i] for i in best.tolist()], pa.string())],
            ["word", "n_near", "best_n", "best"])

    held: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*held, pa.Table.from_batches([batch])]).combine_chunks()
        held = []
        if not rows.num_rows:
            continue
        ends = np.flatnonzero(_changes(rows, names)) + 1  # the last half may go on in the next batch
        size, start = rows.column("size").to_numpy(), 0
        for end, following in zip(ends, [*ends[1:], None]):
            if following is None or following - start > BLOCK_WORDS or (
                    (following - start) * int(size[following - 1]) > _INDEX_LETTERS):
                if end - start > 1:
                    yield compare(rows.slice(start, end - start))
                start = int(end)
        held = [rows.slice(start)]
    for rows in held:
        if rows.num_rows > 1:
            yield compare(rows)


def _changes(rows: pa.Table, names: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before in any of ``names``."""
    new = np.zeros(max(rows.num_rows - 1, 0), bool)
    for name in names:
        values = rows.column(name).to_numpy()
        new |= values[1:] != values[:-1]
    return new


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` with any near word: how many, and the most frequent one with its count.

    ``vocabulary`` has distinct words in ``word`` and their frequency ``n``. Words are near if
    they differ by exactly one inserted, deleted or replaced code point. Of equally frequent ones
    the smallest in code-point order is the best.
    """
    keys = vocabulary.select("word", "n", F.inline(_halves()))
    group = ["size", "last", "half"]
    crowded = stored(keys.groupBy(*group).agg(F.count("*").alias("words")).where(F.col("words") > BLOCK_WORDS)
                     .select(*group, F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("needed")), "crowded-halves")
    blocks = F.coalesce("needed", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.least(own, x) * blocks + F.greatest(own, x))
    dealt = (keys.join(crowded, group, "left")
             .select("word", "n", *group, own.alias("own"), blocks.alias("blocks"), F.explode(pairs).alias("block")))
    found = (dealt.repartition(*group, "block").sortWithinPartitions(*group, "block", F.desc("n"), "word")
             .mapInArrow(_best_near, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", (-F.col("b.order")).alias("best_n"), F.col("b.best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``form`` leads to; each round doubles the steps."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(following, "root", "left").select("word", "root", "next"), "spelling-roots")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """Every ``word`` of ``vocabulary`` with its more frequent ``form`` and the ``root`` of its group.

    The form is the most frequent near word (see :func:`near_words`) if that occurs at least
    ``ratio`` times as often, else null; the root follows forms to the last one. ``n``, ``n_near`` and
    ``form_n`` are the word's frequency, its number of near words and the form's frequency. An
    empty vocabulary gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms can lead in a circle unless each is at least twice as frequent")
    led = F.col("best_n") >= F.col("n") * ratio
    words = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best")).alias("form"), F.when(led, F.col("best_n")).alias("form_n")), "spelling-forms")
    roots = _roots(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling groups of all words in ``docs`` with five letters or more and three occurrences."""
    return group_spellings(stored(count_words(docs), "vocabulary"))
