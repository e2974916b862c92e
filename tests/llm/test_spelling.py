import random

import pytest

from vitalstat.llm import spelling

WORDS = "word string, n long"


def apart(a: str, b: str) -> bool:
    """Whether two words differ by one letter, tried out one by one."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [x for x in counts if x != word and apart(x, word)]
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_index_finds_exactly_the_words_one_letter_apart():
    pick = random.Random(1)
    for _ in range(20):
        words = sorted({"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(pick.randint(1, 140))})
        first, second = spelling.one_letter_apart(words)
        found = list(zip(first.tolist(), second.tolist()))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i != j and apart(a, b)}


@pytest.mark.parametrize("block", [16, 2048])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    # With small blocks, words that share a half are dealt over several tasks.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    pick, counts = random.Random(2), {}
    while len(counts) < 400:
        counts["".join(pick.choices("ab", k=pick.randint(1, 11)))] = pick.randint(1, 60)
    found = spelling.group_spellings(spark.createDataFrame(list(counts.items()), WORDS))
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_forms_lead_to_the_root_over_many_steps(spark):
    counts = {"a" * (5 + i): 3 * 2 ** i for i in range(12)}
    found = spelling.group_spellings(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert {r["root"] for r in found} == {"a" * 16}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello hello, HELLO-world; Éclair éclair", None, "", "x" * 40_000 + " hello" * 3, "hello hello"]
    docs = spark.createDataFrame([(t, 1) for t in texts] * 2, "text string, word int")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, min_count=2).collect()}
    # Only A-Z change case.
    assert found == {"hello": 16, "world": 2, "Éclair": 2, "éclair": 2, "x" * 40_000: 2}


def test_nothing_comes_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    one = spelling.group_spellings(spark.createDataFrame([("alone", 5)], WORDS)).collect()
    assert [tuple(r) for r in one] == [("alone", None, "alone", 5, 0, None)]
