"""Analyses of the demographic table: insurance, head counts, data quality and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.labels import zero_filled
from vitalstat.operators.bands import join_bands
from vitalstat.operators.crosstab import crosstab_counts
from vitalstat.operators.sql import sql_over
from vitalstat.operators.topk import top_k_per_group
from vitalstat.operators.windows import running_mean
from vitalstat.plans._sql import BANDED_DEMOGRAPHIC, zero_filled as zf_sql
from vitalstat.schemas import AGE_RANGES, DEMOGRAPHIC, LOCATIONS
from vitalstat.sources.files import read_csv_inferred, write_csv
from vitalstat.sources.tables import bind_by_position, cut_lineage, load_table, run_folder

DEMOGRAPHIC_COLUMNS = [f.name for f in DEMOGRAPHIC.fields]


def _nulls_first(c: str):
    return F.col(c).asc_nulls_first()


# ---------------------------------------------------------------- insurance


def avg_insurance_by_location(demographic: DataFrame) -> DataFrame:
    """Mean insurance per location; NULL and NaN amounts count as 0 and stay in the denominator."""
    return (demographic.groupBy("location")
            .agg(F.avg(zero_filled("insurance_amount")).alias("avg_insurance"))
            .orderBy(_nulls_first("location")))


AVG_INSURANCE_BY_LOCATION_SQL = f"""
SELECT location, avg({zf_sql('insurance_amount')}) AS avg_insurance
FROM demographic GROUP BY location ORDER BY location NULLS FIRST
"""


def moving_avg_insurance(demographic: DataFrame, preceding: int | None = 3,
                         ranges: int | None = None) -> DataFrame:
    """Mean of the zero-filled insurance over each row and up to ``preceding`` earlier rows.

    Rows are ordered by ``seqn`` then amount within each location; ``preceding=None`` gives
    the running mean from the first row of the location. The window is split into ``ranges``
    of rows, so a location holding most respondents still runs in parallel.
    """
    filled = demographic.select("seqn", "location", zero_filled("insurance_amount").alias("insurance_amount"))
    out = "moving_avg" if preceding is not None else "cumulative_avg"
    return running_mean(filled, "location", ["seqn", "insurance_amount"], "insurance_amount", out,
                        preceding, ranges)


def cumulative_avg_insurance(demographic: DataFrame, ranges: int | None = None) -> DataFrame:
    """Running mean of the zero-filled insurance from the first row of each location."""
    return moving_avg_insurance(demographic, None, ranges)


def _trailing_sql(frame: str, out: str) -> str:
    return f"""
SELECT seqn, location, amt AS insurance_amount,
       avg(amt) OVER (PARTITION BY location ORDER BY seqn, amt ROWS BETWEEN {frame} AND CURRENT ROW) AS {out}
FROM (SELECT seqn, location, {zf_sql('insurance_amount')} AS amt FROM demographic)
"""


MOVING_AVG_INSURANCE_SQL = _trailing_sql("3 PRECEDING", "moving_avg")
MOVING_AVG_INSURANCE_THREE_ROWS_SQL = _trailing_sql("2 PRECEDING", "moving_avg")
CUMULATIVE_AVG_INSURANCE_SQL = _trailing_sql("UNBOUNDED PRECEDING", "cumulative_avg")


def top_insured_per_location(demographic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest insurance amounts of each location, numbered from 1; ties by seqn."""
    valid = demographic.where(F.col("insurance_amount").isNotNull() & ~F.isnan("insurance_amount"))
    ranked = top_k_per_group(valid.select("location", "seqn", "insurance_amount"), ["location"],
                             [F.col("insurance_amount").desc(), F.col("seqn").asc()], k)
    return ranked.select("location", "position", "seqn", "insurance_amount")


TOP_INSURED_PER_LOCATION_SQL = """
SELECT location, CAST(position AS INTEGER) AS position, seqn, insurance_amount FROM (
  SELECT location, seqn, insurance_amount,
         row_number() OVER (PARTITION BY location ORDER BY insurance_amount DESC, seqn ASC) AS position
  FROM demographic WHERE insurance_amount IS NOT NULL AND NOT isnan(insurance_amount))
WHERE position <= 10
"""


def approx_insurance_quantiles_by_location(demographic: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of insurance per location (rank error n/accuracy)."""
    valid = demographic.where(F.col("insurance_amount").isNotNull() & ~F.isnan("insurance_amount"))
    q = F.percentile_approx("insurance_amount", [0.5, 0.9], accuracy)
    return (valid.groupBy("location").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("location", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def insurance_by_age_band_and_location(demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Mean zero-filled insurance and head count per age band and location."""
    banded = join_bands(demographic, bands, "age")
    return (banded.groupBy("age_range", "location")
            .agg(F.count(F.lit(1)).alias("respondents"),
                 F.avg(zero_filled("insurance_amount")).alias("avg_insurance"))
            .orderBy("age_range", _nulls_first("location")))


INSURANCE_BY_AGE_BAND_AND_LOCATION_SQL = f"""
WITH {BANDED_DEMOGRAPHIC}
SELECT age_range, location, count(*) AS respondents, avg({zf_sql('insurance_amount')}) AS avg_insurance
FROM banded GROUP BY age_range, location ORDER BY age_range, location NULLS FIRST
"""

# ---------------------------------------------------------------- head counts


def age_range_by_location(demographic: DataFrame, bands: DataFrame,
                          locations=LOCATIONS) -> DataFrame:
    """Head count per age band, one column per location; empty cells are 0."""
    banded = join_bands(demographic.select("age", "location"), bands, "age")
    return crosstab_counts(banded, ["age_range"], "location", locations).orderBy("age_range")


def _location_cells(col: str = "location", weight: str | None = None) -> str:
    if weight is None:
        return ", ".join(f"count(*) FILTER (WHERE {col} = {v}) AS location_{v}" for v in LOCATIONS)
    return ", ".join(f"CAST(coalesce(sum({weight}) FILTER (WHERE {col} = {v}), 0) AS BIGINT) AS location_{v}"
                     for v in LOCATIONS)


AGE_RANGE_BY_LOCATION_SQL = f"""
WITH {BANDED_DEMOGRAPHIC}
SELECT age_range, {_location_cells()} FROM banded GROUP BY age_range ORDER BY age_range
"""


def income_by_location(demographic: DataFrame, locations=LOCATIONS) -> DataFrame:
    """Head count per income value, one column per location; NULL income is its own row.

    Expressed in SQL over the demographic DataFrame.
    """
    cells = ", ".join(f"count_if(location = {int(v)}) AS location_{int(v)}" for v in locations)
    query = f"SELECT income, {cells} FROM {{demographic}} GROUP BY income ORDER BY income NULLS FIRST"
    return sql_over(demographic.sparkSession, query, demographic=demographic)


INCOME_BY_LOCATION_SQL = f"""
SELECT income, {_location_cells()} FROM demographic GROUP BY income ORDER BY income NULLS FIRST
"""


def crowded_age_location_groups(demographic: DataFrame, min_members: int = 20) -> DataFrame:
    """(age, location) groups with more than ``min_members`` rows, both keys descending."""
    return (demographic.groupBy("age", "location").agg(F.count(F.lit(1)).alias("members"))
            .where(F.col("members") > min_members)
            .orderBy(F.col("age").desc_nulls_last(), F.col("location").desc_nulls_last()))


CROWDED_AGE_LOCATION_GROUPS_SQL = """
SELECT age, location, count(*) AS members FROM demographic GROUP BY age, location
HAVING count(*) > 20 ORDER BY age DESC NULLS LAST, location DESC NULLS LAST
"""


def household_size_by_age_band(demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Mean household size and head count per age band and location."""
    known = demographic.where(F.col("family_members").isNotNull())
    banded = join_bands(known.select("age", "location", "family_members"), bands, "age")
    return (banded.groupBy("age_range", "location")
            .agg(F.count(F.lit(1)).alias("respondents"), F.avg("family_members").alias("avg_family_members"))
            .orderBy("age_range", _nulls_first("location")))


HOUSEHOLD_SIZE_BY_AGE_BAND_SQL = f"""
WITH {BANDED_DEMOGRAPHIC}
SELECT age_range, location, count(*) AS respondents, avg(family_members) AS avg_family_members
FROM banded WHERE family_members IS NOT NULL
GROUP BY age_range, location ORDER BY age_range, location NULLS FIRST
"""

# ---------------------------------------------------------------- data quality

QUALITY_RULES = ("location_null", "location_out_of_range", "age_null", "age_out_of_range",
                 "insurance_missing", "insurance_negative", "seqn_repeated")


def demographic_quality_report(demographic: DataFrame) -> DataFrame:
    """Rows breaking each validity rule, always one line per rule, with the table's row count."""
    loc, age, amt = F.col("location"), F.col("age"), F.col("insurance_amount")
    tests = {
        "location_null": loc.isNull(),
        "location_out_of_range": loc.isNotNull() & ((loc < 1) | (loc > 5)),
        "age_null": age.isNull(),
        "age_out_of_range": age.isNotNull() & ((age < 0) | (age > 120)),
        "insurance_missing": amt.isNull() | F.isnan(amt),
        "insurance_negative": amt < 0,
    }
    per_seqn = demographic.groupBy("seqn").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(t).alias(r) for r, t in tests.items()])
    totals = per_seqn.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in tests],
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("seqn_repeated"))
    pairs = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    return totals.select(F.expr(f"stack({len(QUALITY_RULES)}, {pairs}) AS (rule, violations)"),
                         F.col("rows"))


DEMOGRAPHIC_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM demographic),
c AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE location IS NULL) AS location_null,
  count(*) FILTER (WHERE location IS NOT NULL AND (location < 1 OR location > 5)) AS location_out_of_range,
  count(*) FILTER (WHERE age IS NULL) AS age_null,
  count(*) FILTER (WHERE age IS NOT NULL AND (age < 0 OR age > 120)) AS age_out_of_range,
  count(*) FILTER (WHERE insurance_amount IS NULL OR isnan(insurance_amount)) AS insurance_missing,
  count(*) FILTER (WHERE insurance_amount < 0) AS insurance_negative FROM t),
r AS (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS seqn_repeated
      FROM (SELECT count(*) AS n FROM t GROUP BY seqn HAVING count(*) > 1))
SELECT 'location_null' AS rule, location_null AS violations, rows FROM c UNION ALL
SELECT 'location_out_of_range', location_out_of_range, rows FROM c UNION ALL
SELECT 'age_null', age_null, rows FROM c UNION ALL
SELECT 'age_out_of_range', age_out_of_range, rows FROM c UNION ALL
SELECT 'insurance_missing', insurance_missing, rows FROM c UNION ALL
SELECT 'insurance_negative', insurance_negative, rows FROM c UNION ALL
SELECT 'seqn_repeated', seqn_repeated, rows FROM c, r
"""


def distinct_demographic(demographic: DataFrame) -> DataFrame:
    """Each distinct full row once (NULLs equal, NaN equals NaN)."""
    return demographic.distinct()


DISTINCT_DEMOGRAPHIC_SQL = "SELECT DISTINCT * FROM demographic"


def duplicate_respondents(demographic: DataFrame) -> DataFrame:
    """Ids with more than one row: their row count and their count of distinct rows."""
    per_row = demographic.groupBy(*demographic.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("seqn")
            .agg(F.sum("_copies").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
            .where(F.col("records") > 1))


DUPLICATE_RESPONDENTS_SQL = """
SELECT seqn, CAST(sum(c) AS BIGINT) AS records, count(*) AS distinct_records
FROM (SELECT seqn, family_members, location, income, insurance_amount, age, count(*) AS c
      FROM demographic GROUP BY ALL)
GROUP BY seqn HAVING sum(c) > 1
"""

# Refusal and unknown codes per coded column, as (table, column, code).
SPECIAL_CODES = (
    ("demographic", "income", 77), ("demographic", "income", 99), ("demographic", "age", 999),
    ("questionnaire", "rooms", 77), ("questionnaire", "rooms", 99),
    ("questionnaire", "junk_food_frequency", 7777), ("questionnaire", "junk_food_frequency", 9999),
    ("demographic", "family_members", 0),
)


def special_code_counts(demographic: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Rows holding each refusal or unknown code, one line per coded value (always all)."""
    parts = []
    for table, df in (("demographic", demographic), ("questionnaire", questionnaire)):
        codes = [(c, v) for t, c, v in SPECIAL_CODES if t == table]
        counts = df.agg(*[F.count_if(F.col(c) == v).alias(f"{c}_{v}") for c, v in codes])
        pairs = ", ".join(f"'{c}', {v}, `{c}_{v}`" for c, v in codes)
        parts.append(counts.select(F.expr(f"stack({len(codes)}, {pairs}) AS (column_name, code, rows)")))
    out = parts[0].unionByName(parts[1])
    return out.select("column_name", F.col("code").cast("int"), "rows")


SPECIAL_CODE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({v} AS INTEGER) AS code, count(*) FILTER (WHERE {c} = {v}) AS rows FROM {t}"
    for t, c, v in SPECIAL_CODES)


def sample_respondents_by_location(demographic: DataFrame, fraction: float | dict = 0.1,
                                   seed: int = 17) -> DataFrame:
    """Bernoulli sample of each location: every row kept independently with its stratum's probability.

    ``fraction`` is one probability for every location or a mapping from location (None for
    NULL) to probability; unlisted locations are not sampled.
    """
    if isinstance(fraction, dict):
        p = F.lit(0.0)
        for loc, frac in fraction.items():
            hit = F.col("location").isNull() if loc is None else F.col("location") == F.lit(loc)
            p = F.when(hit, F.lit(float(frac))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return demographic.where(F.rand(seed) < p).select(*DEMOGRAPHIC_COLUMNS)

# ---------------------------------------------------------------- job functions


def _demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "demographic")


def run_avg_insurance_by_location(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean insurance per location, also written as CSV with a header."""
    result = avg_insurance_by_location(_demo(spark, tables_dir))
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "avg_insurance_by_location"))
    return result


def run_moving_avg_insurance(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Four-row trailing mean of insurance per location, also written as CSV with a header."""
    result = moving_avg_insurance(_demo(spark, tables_dir), 3)
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "moving_avg_insurance"))
    return result


def run_moving_avg_insurance_three_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moving_avg_insurance(_demo(spark, tables_dir), 2)


def run_cumulative_avg_insurance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_avg_insurance(_demo(spark, tables_dir))


def run_top_insured_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_insured_per_location(_demo(spark, tables_dir))


def run_approx_insurance_quantiles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_insurance_quantiles_by_location(_demo(spark, tables_dir))


def run_insurance_by_age_band_and_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insurance_by_age_band_and_location(_demo(spark, tables_dir),
                                              load_table(spark, tables_dir, "age_ranges"))


def run_age_range_by_location(spark: SparkSession, tables_dir: str, bands_csv: str | None = None,
                              out: str | None = None) -> DataFrame:
    """Head count per age band and location, written as CSV with a header.

    ``bands_csv`` names a CSV file of age bands with a header, read by position;
    without it the ``age_ranges`` table of ``tables_dir`` is used.
    """
    bands = (bind_by_position(read_csv_inferred(spark, bands_csv), AGE_RANGES) if bands_csv
             else load_table(spark, tables_dir, "age_ranges"))
    result = age_range_by_location(_demo(spark, tables_dir), bands)
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "age_range_by_location"))
    return result


def run_income_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_by_location(_demo(spark, tables_dir))


def run_crowded_age_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowded_age_location_groups(_demo(spark, tables_dir))


def run_household_size_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_size_by_age_band(_demo(spark, tables_dir), load_table(spark, tables_dir, "age_ranges"))


def run_demographic_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographic_quality_report(_demo(spark, tables_dir))


def run_distinct_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_demographic(_demo(spark, tables_dir))


def run_duplicate_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_respondents(_demo(spark, tables_dir))


def run_special_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return special_code_counts(_demo(spark, tables_dir), load_table(spark, tables_dir, "questionnaire"))


def run_sample_respondents_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_respondents_by_location(_demo(spark, tables_dir))
