import pytest

from tests.compare import assert_matches
from vitalstat.plans import demographics as d
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name, ordered", [
    ("avg_insurance_by_location", True),
    ("moving_avg_insurance", False),
    ("moving_avg_insurance_three_rows", False),
    ("cumulative_avg_insurance", False),
    ("top_insured_per_location", False),
    ("insurance_by_age_band_and_location", True),
    ("age_range_by_location", True),
    ("income_by_location", True),
    ("crowded_age_location_groups", True),
    ("household_size_by_age_band", True),
    ("demographic_quality_report", False),
    ("distinct_demographic", False),
    ("duplicate_respondents", False),
    ("special_code_counts", False),
])
def test_against_reference_sql(spark, tables, scale, name, ordered):
    folder = tables[scale]
    demo = load_table(spark, folder, "demographic")
    bands = load_table(spark, folder, "age_ranges")
    quest = load_table(spark, folder, "questionnaire")
    build = {
        "avg_insurance_by_location": lambda: d.avg_insurance_by_location(demo),
        "moving_avg_insurance": lambda: d.moving_avg_insurance(demo, 3),
        "moving_avg_insurance_three_rows": lambda: d.moving_avg_insurance(demo, 2),
        "cumulative_avg_insurance": lambda: d.cumulative_avg_insurance(demo),
        "top_insured_per_location": lambda: d.top_insured_per_location(demo),
        "insurance_by_age_band_and_location": lambda: d.insurance_by_age_band_and_location(demo, bands),
        "age_range_by_location": lambda: d.age_range_by_location(demo, bands),
        "income_by_location": lambda: d.income_by_location(demo),
        "crowded_age_location_groups": lambda: d.crowded_age_location_groups(demo),
        "household_size_by_age_band": lambda: d.household_size_by_age_band(demo, bands),
        "demographic_quality_report": lambda: d.demographic_quality_report(demo),
        "distinct_demographic": lambda: d.distinct_demographic(demo),
        "duplicate_respondents": lambda: d.duplicate_respondents(demo),
        "special_code_counts": lambda: d.special_code_counts(demo, quest),
    }[name]
    assert_matches(build(), folder, getattr(d, name.upper() + "_SQL"), ordered=ordered)


@pytest.mark.parametrize("ranges", [1, 50])
@pytest.mark.parametrize("preceding", [3, 2, None])
def test_split_window_equals_plain_window(spark, tables, ranges, preceding):
    demo = load_table(spark, tables["odd"], "demographic")
    sql = {3: d.MOVING_AVG_INSURANCE_SQL, 2: d.MOVING_AVG_INSURANCE_THREE_ROWS_SQL,
           None: d.CUMULATIVE_AVG_INSURANCE_SQL}[preceding]
    assert_matches(d.moving_avg_insurance(demo, preceding, ranges), tables["odd"], sql)
