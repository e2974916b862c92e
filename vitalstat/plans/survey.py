"""The survey as a whole: subtotals, weights for those who have answered, and a release without ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.functions.labels import zero_filled
from vitalstat.operators.mentions import drugs_held
from vitalstat.plans._sql import HELD_CTE
from vitalstat.plans._sql import zero_filled as zero_filled_sql
from vitalstat.schemas import LOCATIONS
from vitalstat.sources.files import write_csv
from vitalstat.sources.tables import cut_lineage, load_table, run_folder

TRAITS = ("location", "family_members", "income", "age_range")


def _bands_of_ages(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """``at_age`` and ``age_range`` of every band of every age in ``rows``; NULL if it is in none."""
    ages = rows.select(F.col("age").alias("at_age")).distinct()
    return ages.join(bands, F.col("at_age").between(F.col("min_age"), F.col("max_age")), "left").select("at_age", "age_range")


def with_band(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """``rows`` with ``age_range``, the first label in text order whose bounds hold the age, or NULL.

    There is one label for each age in years, so few that they are sent to the rows, however many these are.
    """
    first = _bands_of_ages(rows, bands).groupBy("at_age").agg(F.min("age_range").alias("age_range"))
    return rows.join(F.broadcast(first), F.col("age").eqNullSafe(F.col("at_age"))).drop("at_age")

# ---------------------------------------------------------------- subtotals


def survey_subtotals(demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Head counts and mean insurance for all combinations of age band, location and income, with all subtotals.

    ``by_...`` tells which dimensions a row is split by. A record in several bands counts in each, but
    once in rows that are not split by age; so these come from the records before they meet the
    bands. Either half is one aggregation over grouping sets.
    """
    rows = demographic.select("seqn", "age", "location", "income", zero_filled("insurance_amount").alias("amount"))
    banded = rows.join(_bands_of_ages(rows, bands), F.col("age").eqNullSafe(F.col("at_age")))
    counts = [F.count("*").alias("records"), F.count_distinct("seqn").alias("respondents"), F.avg("amount").alias("avg_insurance")]
    age, location, income = (F.col(c) for c in ("age_range", "location", "income"))
    split = banded.groupingSets([[age, location, income], [age, location], [age, income], [age]], age, location, income)
    whole = rows.groupingSets([[location, income], [location], [income], []], location, income)

    def shaped(df: DataFrame, by_age: bool) -> DataFrame:
        return df.select(F.lit(by_age).alias("by_age_range"), "by_location", "by_income",
                         (age if by_age else F.lit(None).cast("string")).alias("age_range"), "location", "income",
                         "records", "respondents", "avg_insurance")

    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in ("location", "income")]
    return shaped(split.agg(*flags, *counts), True).unionByName(shaped(whole.agg(*flags, *counts), False))


_COUNTS_SQL = f"count(*) AS records, count(DISTINCT seqn) AS respondents, avg({zero_filled_sql('insurance_amount')}) AS avg_insurance"
SURVEY_SUBTOTALS_SQL = f"""
SELECT true AS by_age_range, grouping(location) = 0 AS by_location, grouping(income) = 0 AS by_income,
       age_range, location, income, {_COUNTS_SQL}
FROM demographic LEFT JOIN age_ranges ON age BETWEEN min_age AND max_age
GROUP BY GROUPING SETS ((age_range, location, income), (age_range, location), (age_range, income), (age_range))
UNION ALL
SELECT false, grouping(location) = 0, grouping(income) = 0, NULL, location, income, {_COUNTS_SQL}
FROM demographic GROUP BY GROUPING SETS ((location, income), (location), (income), ())
"""

# ---------------------------------------------------------------- weights


def rake(counts: dict[tuple, int], rows: dict, columns: dict, tolerance: float = 1e-6,
         rounds: int = 10_000) -> dict[tuple, float]:
    """Weights for the cells of a table so that weighted counts add up to the totals of rows and columns.

    Each weight is a factor of its row times one of its column. The two kinds are fitted in turn
    (iterative proportional fitting). It is an error if no such weights exist.
    """
    if {r for r, _ in counts} != set(rows) or {c for _, c in counts} != set(columns):
        raise ValueError("a group of the survey has no respondent to stand for it")
    across, down = dict.fromkeys(rows, 1.0), dict.fromkeys(columns, 1.0)
    for _ in range(rounds):
        for r, total in rows.items():
            across[r] = total / sum(n * down[c] for (x, c), n in counts.items() if x == r)
        sums = {c: down[c] * sum(n * across[r] for (r, x), n in counts.items() if x == c) for c in columns}
        if all(abs(sums[c] / total - 1) <= tolerance for c, total in columns.items()):
            return {(r, c): across[r] * down[c] for r, c in counts}
        for c, total in columns.items():
            down[c] *= total / sums[c]
    raise ValueError("no weights fit both the age bands and the locations of the survey")


def survey_weights(demographic: DataFrame, feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Weights for the respondents of the feed, so that they stand for the survey in age and location.

    Of each respondent the last row counts. Records without a band or outside locations 1 to 5 are
    left out, but only then. The weights of each band, and of each location, add up to its number of
    distinct survey records. Only counts by band and location reach the driver.
    """
    values = ("family_members", "location", "income", "insurance_amount", "age")

    def placed(rows: DataFrame) -> DataFrame:
        inside = with_band(rows, bands).where(F.col("age_range").isNotNull() & F.col("location").isin(list(LOCATIONS)))
        return inside.select("seqn", "age_range", "location")

    target = placed(demographic.distinct()).groupBy("age_range", "location").count().collect()
    last = feed.groupBy("seqn").agg(F.max(F.struct("received_at", "source_file", *values)).alias("r")).select("seqn", "r.*")
    sample = cut_lineage(placed(last))
    counts = {(r["age_range"], r["location"]): r["count"] for r in sample.groupBy("age_range", "location").count().collect()}
    by_band, by_place = {}, {}
    for r in target:
        by_band[r["age_range"]] = by_band.get(r["age_range"], 0) + r["count"]
        by_place[r["location"]] = by_place.get(r["location"], 0) + r["count"]
    if not counts and not target:
        return sample.withColumn("weight", F.lit(1.0))
    cells = [(*cell, weight) for cell, weight in rake(counts, by_band, by_place).items()]
    weights = demographic.sparkSession.createDataFrame(cells, "age_range string, location int, weight double")
    return sample.join(F.broadcast(weights), ["age_range", "location"]).select("seqn", "age_range", "location", "weight")

# ---------------------------------------------------------------- release


def unexposed_records(demographic: DataFrame, bands: DataFrame, least: int = 5) -> DataFrame:
    """``seqn`` and the traits of each record, blanked until at least ``least`` respondents share them.

    Income goes first, then the household size, then the location, each only where fewer share the
    traits that are left at that step. Records that still stand out are withheld.

    Who shares traits with enough others keeps doing so when more are blanked. So only the exposed
    records take the next step, and only they are shuffled for it.
    """
    def sized(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[F.col(t).alias(f"_{t}") for t in TRAITS]).agg(F.count("seqn").alias("_n"))

    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    few = F.col("_n") < least
    records = cut_lineage(with_band(demographic, bands).select("seqn", *TRAITS).distinct())
    groups = cut_lineage(sized(records))
    rare, enough = cut_lineage(groups.where(few)), groups.where(~few)
    shown, exposed = records.join(rare, same, "left_anti"), records.join(rare, same, "left_semi")
    for hidden in ("income", "family_members", "location"):
        exposed = cut_lineage(exposed.withColumn(hidden, F.lit(None).cast("int")).distinct())
        enough = enough.unionByName(sized(exposed).where(~few))
        shown = shown.unionByName(exposed.join(enough, same, "left_semi"))
        exposed = exposed.join(enough, same, "left_anti")
    return shown.distinct()


def public_release(demographic: DataFrame, medications: DataFrame, bands: DataFrame) -> DataFrame:
    """Respondents by traits and drug, and by traits alone where ``drug_name`` is NULL, without anyone's id.

    Neither records nor drugs of a respondent repeat, so respondents are counted as rows, before the shuffle too.
    """
    records = cut_lineage(unexposed_records(demographic, bands))
    held = drugs_held(medications, numeric_seqn("seqn")).withColumnRenamed("respondent", "seqn")
    everyone = records.withColumn("drug_name", F.lit(None).cast("string"))
    return (records.join(held, "seqn").unionByName(everyone)
            .groupBy("age_range", "location", "family_members", "income", "drug_name")
            .agg(F.count("seqn").alias("respondents")))


def _blanked(source: str, hidden: str) -> str:
    """SQL that hides one trait of the records that too few respondents share."""
    shown = ", ".join(f"CASE WHEN n >= 5 THEN r.{t} END AS {t}" if t == hidden else f"r.{t}" for t in TRAITS)
    same = " AND ".join(f"r.{t} IS NOT DISTINCT FROM g.{t}" for t in TRAITS)
    return (f"SELECT r.seqn, {shown} FROM {source} r JOIN (SELECT {', '.join(TRAITS)}, count(DISTINCT seqn) AS n "
            f"FROM {source} GROUP BY {', '.join(TRAITS)}) g ON {same}")


PUBLIC_RELEASE_SQL = f"""
WITH {HELD_CTE},
records AS (
  SELECT DISTINCT seqn, location, family_members, income,
         (SELECT min(age_range) FROM age_ranges WHERE d.age BETWEEN min_age AND max_age) AS age_range FROM demographic d),
one AS ({_blanked('records', 'income')}), two AS ({_blanked('one', 'family_members')}),
three AS ({_blanked('two', 'location')}),
shared AS (SELECT {', '.join(TRAITS)} FROM three GROUP BY ALL HAVING count(DISTINCT seqn) >= 5),
kept AS (SELECT r.* FROM three r JOIN shared g ON {' AND '.join(f'r.{t} IS NOT DISTINCT FROM g.{t}' for t in TRAITS)})
SELECT age_range, location, family_members, income, drug_name, count(DISTINCT seqn) AS respondents
FROM kept JOIN held USING (seqn) GROUP BY ALL
UNION ALL SELECT age_range, location, family_members, income, NULL, count(DISTINCT seqn) FROM kept GROUP BY ALL
"""

# ---------------------------------------------------------------- job functions


def run_survey_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_subtotals(load_table(spark, tables_dir, "demographic"), load_table(spark, tables_dir, "age_ranges"))


def run_survey_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_weights(*[load_table(spark, tables_dir, t) for t in ("demographic", "demographic_feed", "age_ranges")])


def run_public_release(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The release, also written as CSV with a header."""
    release = cut_lineage(public_release(*[load_table(spark, tables_dir, t) for t in ("demographic", "medications", "age_ranges")]))
    write_csv(release, out or run_folder(spark, "public_release"))
    return release
