import random

from vitalstat.plans.corrections import unknown_drug_suggestions

MEDICATIONS = "seqn string, medicine_count int, drug_names string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    pick = random.Random(4)
    known = sorted({"".join(pick.choices("ABÉ", k=pick.randint(1, 12))) for _ in range(80)})
    used = {}
    for _ in range(300):
        name = list(pick.choice(known)) if pick.random() < 0.7 else pick.choices("ABÉ", k=pick.randint(1, 14))
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(name))
            name[at:at + pick.randint(0, 1)] = pick.choices("ABÉ", k=pick.randint(0, 1))
        if name:
            used["".join(name)] = used.get("".join(name), 0) + 1
    lists = [(str(i), 1, f" {n.lower()} ;") for i, (n, count) in enumerate(used.items()) for _ in range(count)]
    lists += [("1", 1, None), (None, 1, ";;"), ("2", 1, " ; ")]
    catalogue = [(n.lower(), "x") for n in known] + [(known[0], None), (None, "x"), ("", "x")]
    found = unknown_drug_suggestions(spark.createDataFrame(lists, MEDICATIONS),
                                     spark.createDataFrame(catalogue, "drug_name string, side_effects string"))
    want = set()
    for name, count in used.items():
        if name not in known:
            far = {k: distance(name, k) for k in known}
            best = min(far.values())
            near = [(name, count, k, d) for k, d in far.items() if d == best <= 2]
            want |= set(near or [(name, count, None, None)])
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert any(r[2] is None for r in rows) and any(r[3] == 2 for r in rows)
