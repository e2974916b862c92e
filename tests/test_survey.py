import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches
from vitalstat.plans import survey as v
from vitalstat.plans.fact_sheet import LOCATION_FACT_SHEET_SQL, location_fact_sheet
from vitalstat.schemas import DEMOGRAPHIC, DEMOGRAPHIC_FEED, MEDICATIONS
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("function, tables_read, sql", [
    (v.survey_subtotals, ["demographic", "age_ranges"], v.SURVEY_SUBTOTALS_SQL),
    (v.public_release, ["demographic", "medications", "age_ranges"], v.PUBLIC_RELEASE_SQL),
    (location_fact_sheet, ["demographic", "questionnaire", "diet", "medications"], LOCATION_FACT_SHEET_SQL),
])
def test_against_reference_sql(spark, tables, scale, function, tables_read, sql):
    folder = tables[scale]
    assert_matches(function(*[load_table(spark, folder, t) for t in tables_read]), folder, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_weights_add_up_to_the_survey(spark, tables, scale):
    demo, feed, bands = (load_table(spark, tables[scale], t) for t in ("demographic", "demographic_feed", "age_ranges"))
    found = v.survey_weights(demo, feed, bands).toPandas()
    assert found["seqn"].is_unique and len(found) and (found["weight"] > 0).all()
    target = v.with_band(demo.distinct(), bands).where("age_range IS NOT NULL AND location BETWEEN 1 AND 5").toPandas()
    for column in ("age_range", "location"):
        got, want = found.groupby(column)["weight"].sum(), target.groupby(column).size()
        assert list(got.index) == list(want.index) and (abs(got / want - 1) < 1e-4).all()
    # One factor for each band and location: ratios between bands are the same everywhere.
    cells = found.groupby(["age_range", "location"])["weight"].agg(["min", "max"])
    assert (cells["max"] / cells["min"] - 1 < 1e-9).all()
    table = cells["min"].unstack()
    ratios = table.div(table.iloc[0]).dropna(axis=1)
    assert (ratios.max(axis=1) / ratios.min(axis=1) - 1 < 1e-6).all()


def test_impossible_weights_are_an_error(spark):
    bands = spark.createDataFrame([("a", 0, 20), ("b", 21, 40)], "age_range string, min_age int, max_age int")
    demo = spark.createDataFrame([(i, 1, 1 + i % 2, 1, 1.0, 10 + 20 * (i // 2 % 2)) for i in range(12)], DEMOGRAPHIC)

    def weigh(*people):
        rows = [(i, 1, place, 1, 1.0, age, "a.csv", None, None) for i, (place, age) in enumerate(people)]
        return v.survey_weights(demo, spark.createDataFrame(rows, DEMOGRAPHIC_FEED), bands).collect()

    assert sorted(r["weight"] for r in weigh((1, 10), (2, 30))) == pytest.approx([6, 6])
    with pytest.raises(ValueError, match="no respondent"):
        weigh((1, 10), (1, 30))
    assert v.rake({("a", 1): 1, ("b", 2): 1}, {"a": 3, "b": 5}, {1: 3, 2: 5}) == {("a", 1): 3, ("b", 2): 5}
    with pytest.raises(ValueError, match="fit both"):
        v.rake({("a", 1): 1, ("b", 2): 1}, {"a": 3, "b": 5}, {1: 4, 2: 4}, rounds=50)


def test_records_are_blanked_step_by_step(spark):
    bands = spark.createDataFrame([("a", 0, 99)], "age_range string, min_age int, max_age int")
    # Made up: five share all traits, five all but income, one shares nothing but the band.
    rows = [(i, 2, 1, 7, 0.0, 30) for i in range(5)] + [(10 + i, 3, 1, i, 0.0, 30) for i in range(5)]
    rows += [(20, 9, 4, 1, 0.0, 30), (0, 2, 1, 7, 0.0, 30)]
    found = v.unexposed_records(spark.createDataFrame(rows, DEMOGRAPHIC), bands).collect()
    assert {tuple(r)[1:] for r in found} == {(1, 2, 7, "a"), (1, 3, None, "a")} and len(found) == 10


def test_release_of_repeated_and_missing_values(spark, tmp_path):
    # Made up: few values for each trait, so that blanked records meet others of the same respondent.
    pick = random.Random(5)
    people = [(pick.randrange(90), pick.choice([None, 1, 1, 1, 2]), pick.choice([None, 1, 1, 2]), pick.choice([None, 1, 1, 2, 3, 4]),
               float(pick.randrange(2)), pick.choice([None, 10, 20, 60, 99])) for _ in range(260)]
    taken = [(pick.choice([None, "x", f" {i}.0", f"0{i}", str(i)]), 1, pick.choice([None, "", ";", "a;A", " b;c", "a;b;;"])) for i in range(90)]
    frames = {"demographic": spark.createDataFrame(people + people[:40], DEMOGRAPHIC),
              "medications": spark.createDataFrame(taken + taken[:20], MEDICATIONS),
              "age_ranges": spark.createDataFrame([("b", 0, 20), ("a", 15, 60)], "age_range string, min_age int, max_age int")}
    for name, rows in frames.items():
        pq.write_table(rows.toArrow(), tmp_path / f"{name}.parquet")
    release = v.public_release(*frames.values())
    # Respondents are counted in part before the only shuffle by traits and drug.
    assert release._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(age_range") == 1
    assert_matches(release, str(tmp_path), v.PUBLIC_RELEASE_SQL)
    nobody = v.public_release(frames["demographic"].limit(0), frames["medications"], frames["age_ranges"])
    assert nobody.collect() == []
