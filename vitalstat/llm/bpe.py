"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A merge can only ever join two bytes that stand side by side inside some vocabulary token.
Where a pair of neighbouring bytes occurs in no token at all, the text can be cut with
certainty, and so it can between two words of the split pattern. The fragments between these
cuts are encoded independently and their ids put together, which gives the same ids as
encoding the whole text. Fragments that come again are encoded once per task.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word suffix, a
split pattern and byte-level characters.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import load, slices

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
_HEAP_FROM = 48


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _steps(normalizer: dict) -> list[str]:
    return [x["type"] for x in normalizer.get("normalizers", [normalizer])]


class Bpe(dict):
    """Maps a word to its ids, packed as little-endian 32-bit integers.

    Words are added when they are first asked for.
    """

    def __init__(self, vocabulary_json: str) -> None:
        super().__init__()
        spec = json.loads(vocabulary_json)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if (_steps(spec["normalizer"]) != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None
                or model["type"] != "BPE" or split["type"] != "Split" or not split["invert"]):
            raise ValueError("this kind of vocabulary is not supported")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.special_ids = {token: i.to_bytes(4, "little") for token, i in special.items()}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in [*vocabulary.items(), *special.items()]:
            self.tokens[i] = token
        characters = _byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + suffix] for c in characters]
        # Ids of two neighbours: rank of their merge; and the id they become, by rank.
        self.ranks = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        byte = {c: b for b, c in enumerate(characters)}
        self.joined = bytearray(1 << 16)  # by two neighbouring bytes: does a token hold them?
        for token in vocabulary:
            inside = [byte[c] for c in token.removesuffix(suffix)]
            for a, b in zip(inside, inside[1:]):
                self.joined[a << 8 | b] = 1

    def merge(self, ids: list[int]) -> list[int]:
        """Join neighbours by the merge of lowest rank, leftmost first, until none applies."""
        if len(ids) >= _HEAP_FROM:
            return self._merge_long(ids)
        rank, none = self.ranks.get, len(self.merged)
        found = [rank(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) < none:
            i = found.index(best)
            ids[i] = self.merged[best]
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = rank(ids[i - 1] << 32 | ids[i], none)
            if i < len(found):
                found[i] = rank(ids[i] << 32 | ids[i + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of merges, for fragments of any length."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = ids[i] << 32 | ids[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ids[i] << 32 | ids[j] != pair:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        cuts = [i for i, (a, b) in enumerate(zip(data, data[1:]), 1) if not self.joined[a << 8 | b]]
        if cuts:
            ids = [i for a, b in zip([0, *cuts], [*cuts, len(ids)]) for i in self.merge(ids[a:b])]
        else:
            ids = self.merge(ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text; the strings of special tokens become these tokens."""
        out = []
        for part in self.special.split(text) if "<" in text else (text,):
            if self.special.fullmatch(part):
                out.append(self.special_ids[part])
            else:
                # Lower case letter by letter: a sigma does not depend on its place in the word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.__getitem__, self.pattern.findall(plain)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def _codec(vocabulary_json: str) -> Bpe:
    """One per Python worker, so that the vocabulary is read once."""
    return Bpe(vocabulary_json)


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the text ``decoded`` from them, for every row of ``docs``.

    ``vocabulary`` is the path of the JSON file on the machine that plans the job; its content
    travels with the tasks. ``ids`` are little-endian unsigned 32-bit integers. Null and empty
    texts have no tokens. Repeated rows are encoded as often as they are there, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(map(codec.decode, ids), pa.string(), size=len(ids))], ["doc_id", "ids", "decoded"])
        codec.clear()  # the worker lives on, maybe for other operators that need the memory

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def run_encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` under the lower-casing word vocabulary."""
    out = encode_and_decode(load(spark, tables_dir, "documents"), vocabulary_file())
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
