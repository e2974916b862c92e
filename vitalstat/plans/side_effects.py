"""The drug side-effect catalogue: lookups, frequencies, conflicts and respondent exposure.

Catalogue drug names match mention tokens ignoring case. The catalogue is a lookup that does
not grow with the survey; Spark broadcasts or shuffles it by its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.tokens import clean_token, split_list
from vitalstat.operators.mentions import dealt_by, explode_mentions, link_numeric, medication_lists
from vitalstat.plans._sql import clean, mentions_cte, numeric_key
from vitalstat.sources.files import write_csv
from vitalstat.sources.tables import cut_lineage, load_table, run_folder

# Drug names looked up by the registered side-effect queries.
EXAMPLE_DRUGS = ("nevamycal", "VORIVIRON", "Loriloxan", "NOT-A-DRUG")


def _listed(side_effects: DataFrame) -> DataFrame:
    return side_effects.where(F.col("drug_name").isNotNull() & F.col("side_effects").isNotNull())


def side_effect_pairs(side_effects: DataFrame) -> DataFrame:
    """One row per (drug, listed effect) occurrence; effects split on ',' and kept verbatim."""
    return (_listed(side_effects)
            .select("drug_name", F.explode(split_list("side_effects", ",")).alias("side_effect")))


EFFECTS_CTE = """
effects AS (
  SELECT drug_name, unnest(CASE WHEN side_effects <> '' AND regexp_replace(side_effects, ',+$', '') = ''
                                THEN []::VARCHAR[]
                                ELSE string_split(regexp_replace(side_effects, ',+$', ''), ',') END) AS side_effect
  FROM side_effects WHERE drug_name IS NOT NULL AND side_effects IS NOT NULL
)"""

SIDE_EFFECT_PAIRS_SQL = f"WITH {EFFECTS_CTE} SELECT drug_name, side_effect FROM effects"


def side_effects_for_drugs(side_effects: DataFrame, drugs: Sequence[str], *, clean: bool = False) -> DataFrame:
    """Distinct effects of the catalogue rows whose name matches an argument, ignoring case.

    The arguments become a one-column table used in a semi-join, lower-cased by
    Spark on both sides. ``clean`` trims spaces and one final full stop and drops empties.
    """
    spark = side_effects.sparkSession
    wanted = spark.createDataFrame([(d,) for d in drugs], "drug string").select(F.lower("drug").alias("_key"))
    chosen = _listed(side_effects).join(wanted, F.lower("drug_name") == F.col("_key"), "left_semi")
    effects = chosen.select(F.explode(split_list("side_effects", ",")).alias("side_effect"))
    if clean:
        effects = effects.select(clean_token("side_effect").alias("side_effect")).where(F.col("side_effect") != "")
    return effects.distinct()


def _for_drugs_sql(cleaned: bool) -> str:
    names = ", ".join(f"lower('{d}')" for d in EXAMPLE_DRUGS)
    effect = clean("side_effect") if cleaned else "side_effect"
    where = f"AND {clean('side_effect')} <> ''" if cleaned else ""
    return f"""
WITH {EFFECTS_CTE}
SELECT DISTINCT {effect} AS side_effect FROM effects WHERE lower(drug_name) IN ({names}) {where}
"""


SIDE_EFFECTS_FOR_DRUGS_SQL = _for_drugs_sql(False)
SIDE_EFFECTS_FOR_DRUGS_CLEAN_SQL = _for_drugs_sql(True)


def side_effect_frequency(side_effects: DataFrame) -> DataFrame:
    """Distinct lower-cased catalogue drugs listing each effect, most listed first."""
    pairs = side_effect_pairs(side_effects)
    return (pairs.groupBy("side_effect").agg(F.count_distinct(F.lower("drug_name")).alias("drugs"))
            .orderBy(F.col("drugs").desc(), F.col("side_effect").asc()))


SIDE_EFFECT_FREQUENCY_SQL = f"""
WITH {EFFECTS_CTE}
SELECT side_effect, count(DISTINCT lower(drug_name)) AS drugs FROM effects
GROUP BY side_effect ORDER BY drugs DESC, side_effect ASC
"""


def side_effect_catalogue_conflicts(side_effects: DataFrame) -> DataFrame:
    """Names listed more than once ignoring case, with their count of distinct effect lists."""
    named = side_effects.where(F.col("drug_name").isNotNull())
    lists = F.count_distinct("side_effects") + F.max(F.col("side_effects").isNull().cast("int"))
    return (named.groupBy(F.lower("drug_name").alias("drug_key"))
            .agg(F.count(F.lit(1)).alias("entries"), lists.cast("long").alias("distinct_lists"))
            .where(F.col("entries") > 1))


SIDE_EFFECT_CATALOGUE_CONFLICTS_SQL = """
SELECT lower(drug_name) AS drug_key, count(*) AS entries,
       count(DISTINCT side_effects) + max(CASE WHEN side_effects IS NULL THEN 1 ELSE 0 END) AS distinct_lists
FROM side_effects WHERE drug_name IS NOT NULL GROUP BY lower(drug_name) HAVING count(*) > 1
"""


def _effect_lists(side_effects: DataFrame) -> DataFrame:
    """The distinct effects of each lower-cased name of the catalogue, as one sorted list."""
    return (side_effect_pairs(side_effects).groupBy(F.lower("drug_name").alias("_key"))
            .agg(F.array_sort(F.collect_set("side_effect")).alias("_effects")))


def side_effects_per_respondent(medications: DataFrame, side_effects: DataFrame) -> DataFrame:
    """Per seqn text: distinct effects it is exposed to and distinct tokens that link to effects.

    Mentions are reduced to distinct (seqn, token) before they meet the catalogue, which has one
    list of effects per name. A seqn gathers distinct lists, so it never holds more than the
    catalogue, however many rows it has. Only the drug lists are shuffled, not the effects.
    """
    lists = dealt_by(medication_lists(medications).where(F.col("seqn").isNotNull()), "seqn")
    held = explode_mentions(lists).select("seqn", "drug_name").distinct()
    exposed = held.join(_effect_lists(side_effects), F.lower("drug_name") == F.col("_key"))
    lists = exposed.groupBy("seqn").agg(F.count(F.lit(1)).alias("drugs"), F.collect_set("_effects").alias("_lists"))
    distinct = F.size(F.array_distinct(F.flatten("_lists"))).cast("long")
    return lists.select("seqn", "drugs", distinct.alias("side_effects"))


SIDE_EFFECTS_PER_RESPONDENT_SQL = f"""
WITH {mentions_cte()}, {EFFECTS_CTE}
SELECT m.seqn, count(DISTINCT m.drug_name) AS drugs, count(DISTINCT e.side_effect) AS side_effects
FROM mentions m JOIN effects e ON lower(m.drug_name) = lower(e.drug_name)
WHERE m.seqn IS NOT NULL GROUP BY m.seqn
"""


def side_effect_exposure_by_location(medications: DataFrame, side_effects: DataFrame,
                                     demographic: DataFrame) -> DataFrame:
    """Distinct respondents exposed to each effect, per respondent location.

    The effects of all drugs of a respondent are merged first, so that each respondent counts once
    for an effect and the counts are plain ones.
    """
    linked = link_numeric(medication_lists(medications), demographic, ["location"])
    held = (explode_mentions(linked).select("respondent", "location", F.lower("drug_name").alias("_token"))
            .distinct())
    exposed = (held.join(_effect_lists(side_effects), F.col("_token") == F.col("_key"))
               .groupBy("respondent", "location").agg(F.collect_set("_effects").alias("_lists")))
    effects = exposed.select("location", F.explode(F.array_distinct(F.flatten("_lists"))).alias("side_effect"))
    return effects.groupBy("side_effect", "location").agg(F.count(F.lit(1)).alias("respondents"))


SIDE_EFFECT_EXPOSURE_BY_LOCATION_SQL = f"""
WITH {mentions_cte()}, {EFFECTS_CTE}
SELECT e.side_effect, d.location, count(DISTINCT d.seqn) AS respondents
FROM mentions m JOIN demographic d ON {numeric_key('m.seqn')} = d.seqn
JOIN effects e ON lower(m.drug_name) = lower(e.drug_name)
GROUP BY e.side_effect, d.location
"""

# ---------------------------------------------------------------- job functions


def run_side_effects_for_drugs(spark: SparkSession, tables_dir: str, drugs: Sequence[str] = EXAMPLE_DRUGS,
                               out: str | None = None) -> DataFrame:
    """Distinct effects of the named drugs, also written as CSV with a header."""
    result = side_effects_for_drugs(load_table(spark, tables_dir, "side_effects"), drugs)
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "side_effects_for_drugs"))
    return result


def run_side_effects_for_drugs_clean(spark, tables_dir, drugs: Sequence[str] = EXAMPLE_DRUGS):
    return side_effects_for_drugs(load_table(spark, tables_dir, "side_effects"), drugs, clean=True)


def run_side_effect_pairs(spark, tables_dir):
    return side_effect_pairs(load_table(spark, tables_dir, "side_effects"))


def run_side_effect_frequency(spark, tables_dir):
    return side_effect_frequency(load_table(spark, tables_dir, "side_effects"))


def run_side_effect_catalogue_conflicts(spark, tables_dir):
    return side_effect_catalogue_conflicts(load_table(spark, tables_dir, "side_effects"))


def run_side_effects_per_respondent(spark, tables_dir):
    return side_effects_per_respondent(load_table(spark, tables_dir, "medications"),
                                       load_table(spark, tables_dir, "side_effects"))


def run_side_effect_exposure_by_location(spark, tables_dir):
    return side_effect_exposure_by_location(load_table(spark, tables_dir, "medications"),
                                            load_table(spark, tables_dir, "side_effects"),
                                            load_table(spark, tables_dir, "demographic"))
