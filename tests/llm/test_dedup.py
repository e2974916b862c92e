"""Passage, exact and near deduplication against brute-force versions on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash

from vitalstat.llm import exact_dedup, simhash, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hash string, copies int, group_size int"


def made_up_docs(seed=3):
    """Random texts with shared passages, copies, near copies, odd white space and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(400)]
    passages = [rng.choices(words, k=rng.randint(10, 60)) for _ in range(6)]
    texts = []
    for _ in range(120):
        text = rng.choices(words, k=rng.randint(0, 80))
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = passage
        texts.append(rng.choice([" ", "  ", "\n", "\t\r\n"]).join(text))
    texts += [texts[0], texts[5], texts[5] + " extra", "", " \n", None, None, "ab", "AB", " ".join(["same"] * 3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[9])]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    """The rows with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)


def twins() -> tuple[str, str]:
    """Two words of a and b in an order that hashes modulo a power of two cannot tell apart."""
    word = "ab"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


@pytest.mark.parametrize("width", [10, 11, 12, 13])
def test_passages_equal_brute_force(spark, width):
    rows = made_up_docs()
    # Same texts but for one such word; and texts that begin with two repeated blocks.
    rest = " ".join(f"x{i}" for i in range(width - 1))
    rows += [(900 + i, f"{word} {rest}") for i, word in enumerate(twins())]
    start = " ".join(f"z{i}" for i in range(40))
    rows += [(910, start), (911, start + " other end"), (912, "other start " + start)]
    lists = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in lists:
        for k in range(len(words) - width + 1):
            if i is not None:
                key = tuple(words[k:k + width])
                first[key] = min(first.get(key, i), i)
    want = Counter()
    for i, words in lists:
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            if i is not None and first[tuple(words[k:k + width])] < i:
                gone[k:k + width] = [True] * width
        want[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), width).collect()
    assert Counter((r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["removed"]), r["kept_text"])
                   for r in got) == want
    assert sum(n for (_, _, gone, _), n in want.items() if gone) > 20


@pytest.mark.parametrize("keep, best", [("smallest", min), ("greatest", max)])
def test_exact_duplicates_equal_brute_force(spark, keep, best):
    rows = made_up_docs()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    got = exact_dedup.duplicate_report(frame(spark, rows), keep).collect()
    assert len(got) == len(rows)
    for text, ids in groups.items():
        own = [r for r in got if r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        keep_id = best((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(keep_id, len(ids))}
        assert [r["doc_id"] for r in own if r["kept"]] == [keep_id]
    one = exact_dedup.keep_one_per_text(frame(spark, rows), keep)
    assert one.columns == ["doc_id", "text", "hash", "copies", "group_size"] and one.count() == len(groups)


def test_tries_hold_many_texts_and_any_size_gives_the_same(spark, monkeypatch):
    rows = [(i, f"text {i % 400} of many") for i in range(1000)]
    depths = []
    values = exact_dedup.PatriciaTrie.values

    def watched(trie):
        found = list(values(trie))
        depths.append((len(found), max((len(e[1]._edges) for e in trie._edges.values()), default=0)))
        return iter(found)

    monkeypatch.setattr(exact_dedup.PatriciaTrie, "values", watched)
    batch = pa.RecordBatch.from_pylist([{"id": i, "copies": 1, "body": t, "length": len(t), "hash": hash(t)}
                                        for i, t in sorted(rows, key=lambda r: (len(r[1]), hash(r[1])))])
    results = []
    for size in (4 << 20, 200, 0):
        monkeypatch.setattr(exact_dedup, "TRIE_BYTES", size)
        run, _ = exact_dedup._owner_rows(greatest=False)
        results.append(sorted((r["body"], r["id"], r["copies"]) for b in run(iter([batch])) for r in b.to_pylist()))
        if size == 4 << 20:
            assert depths == [(400, 10)]  # one trie for all, which forks where the numbers differ
    assert results[0] == results[1] == results[2] and len(results[0]) == 400 and len(depths) > 400


def test_trie_tells_prefixes_apart():
    trie = exact_dedup.PatriciaTrie()
    for text in (b"", b"a", b"abc", b"abd", b"a", b"b", b"abc"):
        trie.insert(text, 1, lambda old, new: old + new)
    assert sorted(trie.values()) == [1, 1, 1, 2, 2]


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_docs()

    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), own in zip(rows, group) if own == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(frame(spark, rows)).collect())) == want


def test_fingerprints_are_linked_in_crowds_and_blocks(spark, monkeypatch):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 6))) for _ in range(300)}
    prints |= {rng.getrandbits(63) for _ in range(300)}

    def components(links):
        group = {p: p for p in prints}
        for a, b in links:
            old, new = group[a], group[b]
            if old != new:
                group = {p: new if g == old else g for p, g in group.items()}
        return Counter(Counter(group.values()).values())

    ordered = sorted(prints)
    want = components((a, b) for i, a in enumerate(ordered) for b in ordered[:i] if (a ^ b).bit_count() <= 4)
    frame_ = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for block_rows in (200_000, 40):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
        got = [tuple(r) for r in simhash.near_fingerprints(frame_).collect()]
        assert components(got) == want


@pytest.mark.parametrize("run", [substring_dedup.remove_repeated_passages, exact_dedup.duplicate_report,
                                 simhash.near_duplicate_groups])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
