"""Find licence texts in documents by patience alignment.

Text and template are lists of words. Words that occur once in both are anchors; the longest
increasing subsequence of their places keeps those in the same order, and the gaps between
them are aligned in the same way. The share of a template's words that get aligned is its
coverage, which stays high where names are filled in or a few words are changed. The words that
name the licence and its version may not change: they must all be there, with no others between.

A template is only tried where the document has one of its longest words, on as much text as the
template can span, so long documents cost little more than one pass over their words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.license_templates import TEMPLATES
from vitalstat.llm.texts import load, slices

_WORD = re.compile(r"[^\W_]+")
_NAMING = re.compile(r"\{(.*?)\}", re.DOTALL)
#: Words before a version number, which are often left out.
_VERSION = {"version", "v"}


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first number, whose second ones rise."""
    ends: list[int] = []  # least last value of a rising run, by its length
    last: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        length = bisect_left(ends, b)
        before.append(last[length - 1] if length else -1)
        ends[length:length + 1] = [b]
        last[length:length + 1] = [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in ``a`` and ``b`` that patience alignment pairs, in order."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: i for i, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        anchors = _increasing([(i, place[word]) for i, word in enumerate(a[a0:a1], a0)
                               if in_a[word] == 1 and word in place])
        out.extend(anchors)
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps.extend((i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]))
    return sorted(out)


def _naming_places(template: str) -> list[list[int]]:
    """Places of the words in each pair of braces, without those that may be left out."""
    out = []
    for naming in _NAMING.finditer(template):
        before = len(_WORD.findall(template[:naming.start()]))
        out.append([i for i, word in enumerate(_WORD.findall(naming[1].lower()), before) if word not in _VERSION])
    return out


def _is_named(words: list[str], pairs: list[tuple[int, int]], naming: list[list[int]]) -> bool:
    """Whether all naming words are aligned, and stand in ``words`` without others between them."""
    place = {b: a for a, b in pairs}
    return all(all(i in place for i in own) and len(own) == sum(
        word not in _VERSION for word in words[place[own[0]]:place[own[-1]] + 1]) for own in naming)


class LicenseScanner:
    """Templates ready to be looked for in word lists."""

    def __init__(self, templates: Mapping[str, str], coverage: float) -> None:
        self.coverage = coverage
        # By key word: templates that are tried where it stands, and its first place in them. The
        # longest words serve as keys, as they are the rarest. A passage may lack some of a
        # template's words, so there is one key word more than it can lack.
        self.keys: dict[str, list[tuple[str, list[str], int]]] = {}
        self.naming = {name: _naming_places(text) for name, text in templates.items()}
        for name, text in templates.items():
            own = _WORD.findall(text.lower())
            keys = sorted(set(own), key=lambda word: (-len(word), word))
            for key in keys[:int(len(own) * (1 - coverage) + 1e-9) + 1]:
                self.keys.setdefault(key, []).append((name, own, own.index(key)))

    def scan(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Licence, coverage, and first and end character of each passage that is found.

        Of templates that fit the same passage, the one with most words in it is reported.
        """
        if self.keys.keys().isdisjoint(_WORD.findall(text.lower())):
            return
        found = [*_WORD.finditer(text)]
        words = [m[0].lower() for m in found]
        covered: dict[str, int] = {}
        passages: list[tuple[int, int, int, str, float]] = []
        for i, word in enumerate(words):
            for name, template, at in self.keys.get(word, ()):
                if i < covered.get(name, 0):
                    continue
                slack = max(1, round(len(template) * (1 - self.coverage)))
                start = max(covered.get(name, 0), i - at - slack)
                near = words[start:i - at + len(template) + slack]
                pairs = align(near, template)
                if len(pairs) >= self.coverage * len(template) and _is_named(near, pairs, self.naming[name]):
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    covered[name] = last + 1
                    passages.append((len(pairs), first, last, name, len(pairs) / len(template)))
        kept: list[tuple[int, int]] = []
        for _, first, last, name, share in sorted(passages, key=lambda p: (-p[0], p[1:])):
            if not any(a <= first and last <= b for a, b in kept):
                kept.append((first, last))
                yield name, share, found[first].start(), found[last].end()


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that hold at least ``coverage`` of a licence template's words.

    One row per passage: ``doc_id``, ``license``, ``coverage`` and the characters
    [``start``, ``end``) of the text. ``templates`` maps names to wordings, in which words
    in braces must be found unchanged. Case, punctuation and line breaks do not matter. A notice inside a longer passage that is found is part of it.
    Null and empty texts hold nothing; repeated rows repeat their passages, other columns are
    ignored, and an empty table gives an empty result.
    """
    scanner = LicenseScanner(templates or TEMPLATES, coverage)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [{"doc_id": doc_id, "license": name, "coverage": share, "start": start, "end": end}
                        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        for name, share, start, end in scanner.scan(text)]
                yield pa.RecordBatch.from_pylist(rows, _PASSAGE)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").isNotNull()).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")


_PASSAGE = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                      ("start", pa.int64()), ("end", pa.int64())])


def run_find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all ``documents``."""
    return find_licenses(load(spark, tables_dir, "documents"))
