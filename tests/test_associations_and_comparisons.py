import itertools
import random

import pytest

from tests.compare import assert_matches
from vitalstat.plans import associations as a
from vitalstat.plans import comparisons as c
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]
MEDICATIONS = "seqn string, medicine_count int, drug_names string"


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("function, tables_read, sql", [
    (a.shared_side_effects, ["medications", "side_effects"], a.SHARED_SIDE_EFFECTS_SQL),
    (c.nutrient_difference_by_drug, ["medications", "diet"], c.NUTRIENT_DIFFERENCE_BY_DRUG_SQL),
    (c.age_standardized_drug_use, ["demographic", "medications", "age_ranges"], c.AGE_STANDARDIZED_DRUG_USE_SQL),
])
def test_against_reference_sql(spark, tables, scale, function, tables_read, sql):
    folder = tables[scale]
    assert_matches(function(*[load_table(spark, folder, t) for t in tables_read]), folder, sql, rel=1e-7)


def rules(held: dict[int, set[str]], percent: int) -> dict[tuple, tuple]:
    """Every set of drugs tried out, whatever its size."""
    names, people = sorted(set().union(*held.values())), [h for h in held.values() if h]

    def holders(drugs) -> int:
        return sum(set(drugs) <= h for h in people)

    out = {}
    for size in range(2, len(names) + 1):
        for drugs in itertools.combinations(names, size):
            n = holders(drugs)
            if n and n * 100 >= percent * len(people):
                for last in drugs:
                    rest = [d for d in drugs if d != last]
                    confidence = n / holders(rest)
                    out[";".join(rest), last] = (n, confidence, confidence / (holders([last]) / len(people)))
    return out


@pytest.mark.parametrize("people, percent", [(150, 2), (97, 5), (40, 30)])
def test_rules_equal_brute_force(spark, people, percent):
    pick = random.Random(people)
    drugs = ["B", "C", "D", "E", "F", "ÉA"]
    held = {i: set(pick.sample(drugs, pick.choice([1, 1, 2, 3]))) for i in range(people - 3)}
    # Exactly three of 150 are 2%: these hold a set of four that nobody else does.
    held |= {i: {"A", "B", "C", "D"} for i in range(people - 3, people)}
    rows = [(f" {i}.0", 1, ";".join(h).lower() + ";; ") for i, h in held.items()]
    rows += [(f"000{i}", None, " " + next(iter(h)) + " ") for i, h in held.items()]
    rows += [("n/a", 1, "A;B;X"), (None, 1, "A;B"), ("999", 1, None), ("998", 1, "; ;")]
    found = a.drug_association_rules(spark.createDataFrame(rows, MEDICATIONS), percent).collect()
    want = rules(held, percent)
    assert ("A;B;C", "D") in want or percent > 2
    assert {(r[0], r[1]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(want[r[0], r[1]])


def test_respondents_are_kept_as_bits(spark):
    baskets = spark.createDataFrame([(["A", "rare", "C"],), (["C"],), (["B", "C", "A"],)] * 50, "drugs array<string>")
    marked = a._marked(baskets.coalesce(1), ["A", "B", "C"])
    assert [len(r["bits"]) for r in marked.collect()] == [3 * 192 // 8]  # 150 respondents, in whole words of 64
    pairs = a._larger({(0,): 100, (1,): 50, (2,): 150})
    assert a._holders(marked, 3, pairs, 51) == {(0, 2): 100}
    assert a._holders(marked, 3, pairs, 50) == {(0, 1): 50, (0, 2): 100, (1, 2): 50}
    assert a._larger({(0, 1): 9, (0, 2): 9}) == {} and a._larger({(0, 1): 9, (0, 2): 9, (1, 2): 9}) == {(0, 1): [2]}


def test_no_drugs_no_rules(spark):
    empty = spark.createDataFrame([], MEDICATIONS)
    assert a.drug_association_rules(empty).collect() == []
    assert a.drug_association_rules(spark.createDataFrame([("1", 1, ";")], MEDICATIONS)).collect() == []


def test_only_effects_that_come_up_again_are_grouped(spark):
    meds = spark.createDataFrame([(" 1.0", 1, "a; B;b"), ("01", 1, "C"), ("1", 1, None), ("2", 1, "A;a"), ("3", 1, "a;d"), (None, 1, "A;B"),
                                  ("x", 1, "A;B"), ("4", 1, "b;c;;x"), ("4", 1, "b;c;;x"), ("5", 1, ";")], MEDICATIONS)
    catalogue = [("A", "Rash, cough.,rash"), ("a ", "fever"), ("b", "rash,,fever, itch"), ("C", "RASH.,itch"), ("C", "itch"), ("D", None),
                 ("D", " "), (None, "rash"), ("E", "rash")]
    found = a.shared_side_effects(meds, spark.createDataFrame(catalogue, "drug_name string, side_effects string"))
    # Neither an effect named twice for one drug nor one that a single drug of a respondent has gets to the grouping by effect.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [respondent") < plan.index("array_contains(again") < plan.index("Generate explode(drugs")
    assert sorted(map(tuple, found.collect())) == [(1, "fever", 2, "A;B"), (1, "itch", 2, "B;C"), (1, "rash", 3, "A;B;C"),
                                                   (4, "itch", 2, "B;C"), (4, "rash", 2, "B;C")]
    assert a.shared_side_effects(meds.limit(0), spark.createDataFrame(catalogue, "drug_name string, side_effects string")).collect() == []


def test_small_and_empty_groups(spark):
    meds = spark.createDataFrame([("1", 1, "all;one"), ("2", 1, "All "), ("3", 1, "ALL;two"), ("2", 1, "two")], MEDICATIONS)
    diet = spark.createDataFrame([("1", 10.0, None), ("2", 20.0, float("nan")), ("3", 60.0, 5.0), ("3", 20.0, None)],
                                 "seqn string, carbohydrates double, sugar double").selectExpr(
                                     "*", "cast(null as double) calcium", "0D water_intake")
    found = {(r[0], r[1]): tuple(r)[2:] for r in c.nutrient_difference_by_drug(meds, diet).collect()}
    assert found["ALL", "carbohydrates"] == pytest.approx((3, 0, 70 / 3, None, None))
    assert found["ONE", "carbohydrates"] == pytest.approx((1, 2, 10, 30, None))
    assert found["ALL", "sugar"] == (1, 0, 5, None, None)
    assert ("ONE", "sugar") not in found and ("ALL", "calcium") not in found


def test_shares_with_overlapping_bands(spark):
    bands = spark.createDataFrame([("a", 0, 40), ("b", 30, 60)], "age_range string, min_age int, max_age int")
    people = [(1, 1, 20), (2, 1, 35), (3, 1, 50), (4, 2, 35), (5, 2, 70), (1, 1, 20)]
    demo = spark.createDataFrame(people, "seqn long, location int, age int")
    meds = spark.createDataFrame([("1", 1, "x"), ("2", 1, "X"), ("4", 1, "x"), ("5", 1, "x")], MEDICATIONS)
    found = {(r[0], r[1]): tuple(r)[2:] for r in c.age_standardized_drug_use(demo, meds, bands).collect()}
    # Band a: persons 1, 2, 4. Band b: persons 2, 3, 4.
    assert found == {("X", 1): pytest.approx((2, 2 / 3, (3 * 1 + 3 * 0.5) / 6)), ("X", 2): pytest.approx((1, 1, 1))}
