"""One row of key figures for each location, from all survey tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.functions.labels import severity_level, zero_filled
from vitalstat.plans._sql import numeric_key, severity
from vitalstat.plans._sql import zero_filled as zero_filled_sql
from vitalstat.plans.comparisons import NUTRIENTS
from vitalstat.sources.files import write_csv
from vitalstat.sources.tables import cut_lineage, load_table, run_folder


def _per_respondent(rows: DataFrame, *sums: Column) -> DataFrame:
    """Sums and counts of the distinct rows of each respondent, by the number in their text id."""
    keyed = rows.distinct().withColumn("respondent", numeric_seqn("seqn")).where(F.col("respondent").isNotNull())
    return keyed.groupBy("respondent").agg(*sums)


def location_fact_sheet(demographic: DataFrame, questionnaire: DataFrame, diet: DataFrame,
                        medications: DataFrame) -> DataFrame:
    """Insurance, housing, junk food, nutrition and medication of each location, NULL being one too.

    Rows repeated exactly within a table count once. Figures from other tables are means over the
    matching pairs of rows. Those tables are summed up per respondent first, so each joins one row
    to a demographic record and all means come from one aggregation.
    """
    homes = _per_respondent(questionnaire, F.sum("rooms").alias("rooms"), F.count("rooms").alias("rooms_n"),
                            F.sum("junk_food_frequency").alias("junk"), F.count("*").alias("junk_n"))
    known = {n: F.when(~F.isnan(n), F.col(n)) for n in NUTRIENTS}
    meals = _per_respondent(diet, *[f for n, v in known.items() for f in (F.sum(v).alias(n), F.count(v).alias(f"{n}_n"))])
    named = F.exists(F.split("drug_names", ";"), lambda part: F.trim(part) != "")
    medicated = _per_respondent(medications.where(named), F.lit(1).alias("medicated"))
    joined = demographic.distinct()
    for other in (homes, meals, medicated):
        joined = joined.join(other, F.col("seqn") == F.col("respondent"), "left").drop("respondent")

    def mean(total: Column | str, count: Column | str) -> Column:
        return F.sum(total) / F.nullif(F.sum(count), F.lit(0))

    members = F.nullif("family_members", F.lit(0))
    sheet = joined.groupBy("location").agg(
        F.count("*").alias("records"), F.avg(zero_filled("insurance_amount")).alias("avg_insurance"),
        (F.count("medicated") / F.count("*")).alias("medicated_share"),
        mean(F.col("rooms") / members, F.when(members.isNotNull(), F.col("rooms_n"))).alias("avg_rooms_per_person"),
        mean(F.when(F.col("junk_n") > 0, F.coalesce("junk", F.lit(0))), "junk_n").alias("avg_junk_food_frequency"),
        *[mean(n, f"{n}_n").alias(f"avg_{n}") for n in NUTRIENTS])
    return sheet.select("location", "records", "avg_insurance", "medicated_share", "avg_rooms_per_person",
                        "avg_junk_food_frequency", severity_level("avg_junk_food_frequency").alias("severity_level"),
                        *[f"avg_{n}" for n in NUTRIENTS])


LOCATION_FACT_SHEET_SQL = f"""
WITH people AS (SELECT DISTINCT * FROM demographic),
homes AS (SELECT *, {numeric_key('seqn')} AS respondent FROM (SELECT DISTINCT * FROM questionnaire)),
meals AS (SELECT *, {numeric_key('seqn')} AS respondent FROM (SELECT DISTINCT * FROM diet)),
medicated AS (SELECT DISTINCT {numeric_key('seqn')} AS respondent FROM medications
              WHERE len(list_filter(string_split(drug_names, ';'), lambda p: trim(p, ' ') <> '')) > 0),
base AS (SELECT location, count(*) AS records, avg({zero_filled_sql('insurance_amount')}) AS avg_insurance,
                count(respondent) / count(*) AS medicated_share
         FROM people LEFT JOIN medicated ON seqn = respondent GROUP BY location),
housing AS (SELECT location, avg(rooms / nullif(family_members, 0)) AS avg_rooms_per_person,
                   avg(coalesce(junk_food_frequency, 0)) AS junk
            FROM people p JOIN homes h ON p.seqn = h.respondent GROUP BY location),
eating AS (SELECT location, {', '.join(f'avg({n}) FILTER (WHERE NOT isnan({n})) AS avg_{n}' for n in NUTRIENTS)}
           FROM people p JOIN meals m ON p.seqn = m.respondent GROUP BY location)
SELECT b.location, records, avg_insurance, medicated_share, avg_rooms_per_person, junk AS avg_junk_food_frequency,
       {severity('junk')} AS severity_level, {', '.join(f'avg_{n}' for n in NUTRIENTS)}
FROM base b LEFT JOIN housing h ON b.location IS NOT DISTINCT FROM h.location
LEFT JOIN eating e ON b.location IS NOT DISTINCT FROM e.location
"""


def run_location_fact_sheet(spark: SparkSession, csv_dir: str, out: str | None = None) -> DataFrame:
    """The fact sheet from the CSV files in ``csv_dir``, also written as CSV with a header."""
    tables = [load_table(spark, csv_dir, t, fmt="csv") for t in ("demographic", "questionnaire", "diet", "medications")]
    sheet = cut_lineage(location_fact_sheet(*tables))
    write_csv(sheet, out or run_folder(spark, "location_fact_sheet"))
    return sheet
