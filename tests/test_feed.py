import datetime as dt

import pytest

from tests.compare import assert_matches
from vitalstat.plans import feed as f
from vitalstat.plans import history as h
from vitalstat.schemas import DEMOGRAPHIC_FEED
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["feed_arrivals_per_file", "late_interviews", "feed_resent_records"])
def test_against_reference_sql(spark, tables, scale, name):
    folder = tables[scale]
    result = getattr(f, name)(load_table(spark, folder, "demographic_feed"))
    assert_matches(result, folder, getattr(f, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", SCALES)
def test_merging_batches_in_any_split_gives_the_latest_rows(spark, tables, scale):
    folder = tables[scale]
    feed = load_table(spark, folder, "demographic_feed")
    import tempfile
    out = tempfile.mkdtemp(prefix="vitalstat-upsert-")
    monthly = f.upsert_batches(spark, f.arrival_months(feed), out + "/monthly")
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    random_split = f.upsert_batches(spark, halves, out + "/halves")
    assert_matches(monthly, folder, f.FEED_LATEST_PER_RESPONDENT_SQL)
    assert_matches(random_split, folder, f.FEED_LATEST_PER_RESPONDENT_SQL)


def test_months_are_pushed_down(spark, tables):
    feed = load_table(spark, tables["sf0.001"], "demographic_feed")
    plan = f.arrival_months(feed)[-1]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan


@pytest.mark.parametrize("scale", SCALES)
def test_records_at_interviews(spark, tables, scale):
    feed = load_table(spark, tables[scale], "demographic_feed")
    assert_matches(h.record_at_interview(feed), tables[scale], h.RECORD_AT_INTERVIEW_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_merging_months_gives_the_history(spark, tables, scale, tmp_path):
    feed = load_table(spark, tables[scale], "demographic_feed")
    merged = h.merge_history(spark, f.arrival_months(feed), str(tmp_path / "history"))
    assert_matches(merged, tables[scale], h.RESPONDENT_HISTORY_SQL)
    assert_matches(h.respondent_history(feed), tables[scale], h.RESPONDENT_HISTORY_SQL)


@pytest.mark.parametrize("cuts", [[], [2], [1, 2, 3, 4, 5, 6]])
def test_values_that_return_start_a_new_version(spark, cuts, tmp_path):
    # Made up: one respondent whose income and amount change, and change back.
    nan, day = float("nan"), [dt.datetime(2026, 3, d) for d in range(1, 8)]
    values = [(5, 1.0), (5, 1.0), (None, 1.0), (None, None), (None, nan), (None, nan), (5, 1.0)]
    rows = [(1, 2, 3, income, amount, 40, "a.csv", None, at) for at, (income, amount) in zip(day, values)]
    bounds = list(zip([0, *cuts], [*cuts, len(rows)]))
    batches = [spark.createDataFrame(rows[a:b], DEMOGRAPHIC_FEED) for a, b in bounds]
    found = h.merge_history(spark, batches, str(tmp_path / "history")).orderBy("version").collect()
    assert [(r["version"], r["income"], str(r["insurance_amount"])) for r in found] == [
        (1, 5, "1.0"), (2, None, "1.0"), (3, None, "None"), (4, None, "nan"), (5, 5, "1.0")]
    starts = [day[0], day[2], day[3], day[4], day[6]]
    assert [(r["valid_from"], r["valid_to"]) for r in found] == list(zip(starts, [*starts[1:], None]))
