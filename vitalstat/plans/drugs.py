"""Drug mentions: frequencies by location and age band, prevalence, co-occurrence, name
variants and approximate summaries.

Joins to ``demographic`` use the numeric reading of the medication ``seqn``. Medication
rows are joined before their lists are exploded, so the shuffle carries one row per list,
and every count is partially aggregated before its shuffle; a drug listed in a tenth of all
rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.functions.tokens import clean_token, split_list
from vitalstat.operators.bands import join_bands
from vitalstat.operators.components import connected_components
from vitalstat.operators.crosstab import crosstab_counts, pivot_observed
from vitalstat.operators.mentions import distinct_keys, explode_mentions, link_numeric, medication_lists
from vitalstat.plans._sql import clean, mentions_cte, numeric_key
from vitalstat.schemas import LOCATIONS
from vitalstat.sources.files import write_csv, write_table
from vitalstat.sources.tables import cut_lineage, load_table, run_folder


def _lists(medications: DataFrame) -> DataFrame:
    return medication_lists(medications)


def linked_mentions(medications: DataFrame, demographic: DataFrame, columns: list[str], *,
                    clean: bool = False, upper: bool = False) -> DataFrame:
    """Mentions paired with every demographic row matching their seqn numerically.

    Carries ``respondent`` (the demographic seqn) and the requested demographic ``columns``.
    """
    linked = link_numeric(_lists(medications), demographic, columns)
    return explode_mentions(linked, clean=clean, upper=upper)


NUMERIC_LINK = f"""
linked AS (SELECT m.drug_name, d.seqn AS respondent, d.location, d.age
           FROM mentions m JOIN demographic d ON {numeric_key('m.seqn')} = d.seqn)"""

LOCATION_CELLS = ", ".join(f"count(*) FILTER (WHERE location = {v}) AS location_{v}" for v in LOCATIONS)

# ---------------------------------------------------------------- mention table


def drug_mentions(medications: DataFrame) -> DataFrame:
    """One row per drug token of every medication list: the row's seqn text and the token."""
    return explode_mentions(_lists(medications)).select("seqn", "drug_name")


DRUG_MENTIONS_SQL = f"WITH {mentions_cte()} SELECT seqn, drug_name FROM mentions"

# ---------------------------------------------------------------- by location


def drug_mentions_by_location(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mentions per (drug, respondent location), long form; NULL location is its own value."""
    return (linked_mentions(medications, demographic, ["location"])
            .groupBy("drug_name", "location").agg(F.count(F.lit(1)).alias("mentions")))


DRUG_MENTIONS_BY_LOCATION_SQL = f"""
WITH {mentions_cte()}, {NUMERIC_LINK}
SELECT drug_name, location, count(*) AS mentions FROM linked GROUP BY drug_name, location
"""


def drug_frequency_by_location(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mentions per drug pivoted into one column per observed location; empty cells are NULL.

    The long per-(drug, location) table is checkpointed first, so discovering the columns
    does not run the join a second time.
    """
    long = cut_lineage(drug_mentions_by_location(medications, demographic))
    return pivot_observed(long, ["drug_name"], "location", "mentions")


def drug_frequency_fixed(medications: DataFrame, demographic: DataFrame, locations=LOCATIONS, *,
                         clean: bool = False, upper: bool = False) -> DataFrame:
    """Mentions per drug in one zero-filled column per given location."""
    linked = linked_mentions(medications, demographic, ["location"], clean=clean, upper=upper)
    return crosstab_counts(linked, ["drug_name"], "location", locations)


def drug_frequency_by_location_fixed(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mentions per drug over locations 1-5 with zeros in empty cells, drug names descending."""
    return drug_frequency_fixed(medications, demographic).orderBy(F.col("drug_name").desc())


def drug_frequency_by_location_upper(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """As the fixed table, over upper-cased drug lists."""
    return drug_frequency_fixed(medications, demographic, upper=True)


def drug_frequency_by_location_clean(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """As the fixed table, over cleaned drug names (trimmed, final full stop dropped, no empties)."""
    return drug_frequency_fixed(medications, demographic, clean=True)


DRUG_FREQUENCY_BY_LOCATION_FIXED_SQL = f"""
WITH {mentions_cte()}, {NUMERIC_LINK}
SELECT drug_name, {LOCATION_CELLS} FROM linked GROUP BY drug_name ORDER BY drug_name DESC
"""
DRUG_FREQUENCY_BY_LOCATION_UPPER_SQL = f"""
WITH {mentions_cte('upper(m.drug_names)')}, {NUMERIC_LINK}
SELECT drug_name, {LOCATION_CELLS} FROM linked GROUP BY drug_name
"""
DRUG_FREQUENCY_BY_LOCATION_CLEAN_SQL = f"""
WITH {mentions_cte(cleaned=True)}, {NUMERIC_LINK}
SELECT drug_name, {LOCATION_CELLS} FROM linked GROUP BY drug_name
"""


def drug_users_by_location(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Distinct respondents mentioning each drug, per location."""
    return (linked_mentions(medications, demographic, ["location"])
            .groupBy("drug_name", "location").agg(F.count_distinct("respondent").alias("respondents")))


DRUG_USERS_BY_LOCATION_SQL = f"""
WITH {mentions_cte()}, {NUMERIC_LINK}
SELECT drug_name, location, count(DISTINCT respondent) AS respondents FROM linked GROUP BY drug_name, location
"""


def drug_prevalence(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Share of all distinct respondents that mention each drug, most used first."""
    surveyed = distinct_keys(demographic, "seqn").first()["n"]
    users = (linked_mentions(medications, demographic, [])
             .groupBy("drug_name").agg(F.count_distinct("respondent").alias("respondents")))
    share = F.col("respondents") / F.lit(surveyed).cast("double")
    return (users.select("drug_name", "respondents", share.alias("share"))
            .orderBy(F.col("respondents").desc(), F.col("drug_name").asc()))


DRUG_PREVALENCE_SQL = f"""
WITH {mentions_cte()}, {NUMERIC_LINK}
SELECT drug_name, count(DISTINCT respondent) AS respondents,
       count(DISTINCT respondent) / (SELECT count(DISTINCT seqn) FROM demographic) AS share
FROM linked GROUP BY drug_name ORDER BY respondents DESC, drug_name ASC
"""

# ---------------------------------------------------------------- by age band


def drug_mentions_by_age_band(medications: DataFrame, demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Mentions per (drug, age band) of the matching respondents."""
    linked = link_numeric(_lists(medications), demographic, ["age"])
    banded = join_bands(linked, bands, "age")
    return (explode_mentions(banded).groupBy("drug_name", "age_range")
            .agg(F.count(F.lit(1)).alias("mentions")))


DRUG_MENTIONS_BY_AGE_BAND_SQL = f"""
WITH {mentions_cte()}, {NUMERIC_LINK}
SELECT drug_name, b.age_range, count(*) AS mentions
FROM linked JOIN age_ranges b ON linked.age BETWEEN b.min_age AND b.max_age
GROUP BY drug_name, b.age_range
"""


def polypharmacy_by_age_band(medications: DataFrame, demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Respondents per (age band, number of distinct drugs they mention).

    A respondent's age is the largest non-NULL age among their rows; respondents with no
    mention count with 0 drugs.
    """
    persons = demographic.groupBy("seqn").agg(F.max("age").alias("age"))
    keyed = explode_mentions(_lists(medications).withColumn("respondent", numeric_seqn("seqn")))
    counts = (keyed.where(F.col("respondent").isNotNull() & (F.col("drug_name") != ""))
              .groupBy("respondent").agg(F.count_distinct("drug_name").alias("drugs")))
    joined = persons.join(counts, persons["seqn"] == counts["respondent"], "left")
    per_person = joined.select("age", F.coalesce("drugs", F.lit(0)).alias("drugs"))
    return (join_bands(per_person, bands, "age").groupBy("age_range", "drugs")
            .agg(F.count(F.lit(1)).alias("respondents")))


POLYPHARMACY_BY_AGE_BAND_SQL = f"""
WITH {mentions_cte()},
persons AS (SELECT seqn, max(age) AS age FROM demographic GROUP BY seqn),
counts AS (SELECT k, count(DISTINCT drug_name) AS drugs
           FROM (SELECT {numeric_key('seqn')} AS k, drug_name FROM mentions WHERE drug_name <> '')
           WHERE k IS NOT NULL GROUP BY k)
SELECT b.age_range, coalesce(c.drugs, 0) AS drugs, count(*) AS respondents
FROM persons p LEFT JOIN counts c ON p.seqn = c.k
JOIN age_ranges b ON p.age BETWEEN b.min_age AND b.max_age
GROUP BY b.age_range, coalesce(c.drugs, 0)
"""

# ---------------------------------------------------------------- catalogue coverage


def _catalogue_names(side_effects: DataFrame) -> DataFrame:
    return side_effects.where(F.col("drug_name").isNotNull()).select(F.lower("drug_name").alias("_key")).distinct()


def unknown_drugs(medications: DataFrame, side_effects: DataFrame) -> DataFrame:
    """Distinct mentioned tokens with no catalogue entry (ignoring case), by mention count.

    Mentions are counted per token first, so only the distinct tokens meet the catalogue.
    """
    counts = drug_mentions(medications).groupBy("drug_name").agg(F.count(F.lit(1)).alias("mentions"))
    unknown = counts.join(_catalogue_names(side_effects), F.lower("drug_name") == F.col("_key"), "left_anti")
    return unknown.orderBy(F.col("mentions").desc(), F.col("drug_name").asc())


UNKNOWN_DRUGS_SQL = f"""
WITH {mentions_cte()}
SELECT drug_name, count(*) AS mentions FROM mentions
WHERE lower(drug_name) NOT IN (SELECT lower(drug_name) FROM side_effects WHERE drug_name IS NOT NULL)
GROUP BY drug_name ORDER BY mentions DESC, drug_name ASC
"""

def drug_name_variants(medications: DataFrame) -> DataFrame:
    """Drug names written in more than one way: tokens that agree once cleaned and upper-cased.

    One row per normalised name with at least two distinct raw spellings, with its number of
    spellings and of mentions; a guide for cleaning rules and catalogue lookups.
    """
    mentions = drug_mentions(medications).withColumn("normalized_name", F.upper(clean_token("drug_name")))
    return (mentions.where(F.col("normalized_name") != "")
            .groupBy("normalized_name")
            .agg(F.count_distinct("drug_name").alias("spellings"), F.count(F.lit(1)).alias("mentions"))
            .where(F.col("spellings") > 1))


DRUG_NAME_VARIANTS_SQL = f"""
WITH {mentions_cte()}
SELECT upper({clean('drug_name')}) AS normalized_name, count(DISTINCT drug_name) AS spellings, count(*) AS mentions
FROM mentions WHERE {clean('drug_name')} <> '' GROUP BY 1 HAVING count(DISTINCT drug_name) > 1
"""

# ---------------------------------------------------------------- co-occurrence


def _distinct_nonempty_tokens() -> F.Column:
    return F.array_distinct(F.filter(split_list("drug_names"), lambda t: t != F.lit("")))


def drug_pair_cooccurrence(medications: DataFrame, block: int = 128) -> DataFrame:
    """Respondents holding both drugs of each unordered pair (distinct non-empty tokens per seqn).

    Each respondent's drugs form one set, cut into blocks of ``block`` drugs. Pairs of blocks
    are dealt out to all tasks before their drugs are paired, so an id that stands for many
    people and holds much of the drug vocabulary is not paired in one task.
    """
    held = (explode_mentions(_lists(medications).where(F.col("seqn").isNotNull()))
            .where(F.col("drug_name") != "").groupBy("seqn").agg(F.collect_set("drug_name").alias("drugs"))
            .where(F.size("drugs") > 1).select(F.array_sort("drugs").alias("drugs")))
    last = F.floor((F.size("drugs") - 1) / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("drugs", i * block + 1, block))
    firsts = held.select(blocks.alias("blocks")).select("blocks", F.posexplode("blocks").alias("at", "first"))
    dealt = (firsts.select("first", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("second"))
             .repartition(int(medications.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    pairs = (dealt.select(F.explode("first").alias("drug_a"), "second")
             .select("drug_a", F.explode("second").alias("drug_b")).where(F.col("drug_a") < F.col("drug_b")))
    return pairs.groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("respondents"))


DRUG_PAIR_COOCCURRENCE_SQL = f"""
WITH {mentions_cte()},
held AS (SELECT DISTINCT seqn, drug_name FROM mentions WHERE seqn IS NOT NULL AND drug_name <> '')
SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS respondents
FROM held a JOIN held b ON a.seqn = b.seqn AND a.drug_name < b.drug_name
GROUP BY a.drug_name, b.drug_name
"""


def drug_cooccurrence_components(medications: DataFrame) -> DataFrame:
    """Connected components of drugs linked by appearing in one medication list.

    Each list links its tokens to its least token (a star, not all pairs), which keeps the
    same components with one edge per token. The lists are reduced once to their distinct
    (token, least token) links, checkpointed, and the graph rounds run on that small table.
    """
    lists = (medications.where(F.col("drug_names").isNotNull())
             .select(_distinct_nonempty_tokens().alias("tokens"))
             .where(F.size("tokens") > 0))
    links = cut_lineage(lists.select(F.explode("tokens").alias("node"), F.array_min("tokens").alias("root"))
                        .distinct())
    edges = links.where(F.col("node") != F.col("root")).select(F.col("node").alias("src"),
                                                                F.col("root").alias("dst"))
    labels = connected_components(links.select("node"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("drug_name"), "component", "size")


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_drugs_by_location(medications: DataFrame, demographic: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drug tokens per location."""
    return (linked_mentions(medications, demographic, ["location"]).groupBy("location")
            .agg(F.approx_count_distinct("drug_name", rsd).cast("double").alias("approx_drugs")))


def approx_respondents_by_drug(medications: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct seqn texts mentioning each drug.

    Sketches have ``2 ** log_size`` entries and count few respondents exactly. The hash of a
    seqn is counted, because an empty text would be left out of the sketch.
    """
    mentions = drug_mentions(medications).where(F.col("seqn").isNotNull())
    return (mentions.groupBy("drug_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("seqn"), log_size))
                 .cast("double").alias("approx_respondents")))


def approx_top_drugs(medications: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned drugs; equally frequent ones in order of their names.

    Mentions are counted per task before they are shuffled, so this costs one row per task
    and name, and unlike a frequent-items sketch it also ranks names that are all rare.
    """
    counts = drug_mentions(medications).groupBy("drug_name").agg(F.count("*").cast("double").alias("approx_mentions"))
    return counts.orderBy(F.desc("approx_mentions"), "drug_name").limit(k)

# ---------------------------------------------------------------- job functions


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def run_drug_mentions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Materialize the mention table as Parquet and return it as written.

    The mention-based analyses (all but the co-occurrence components, which need whole
    lists) accept this table in place of the medication rows.
    """
    (meds,) = _tables(spark, tables_dir, "medications")
    path = out or run_folder(spark, "drug_mentions")
    write_table(drug_mentions(meds), path)
    return spark.read.parquet(path)


def run_drug_mentions_by_location(spark, tables_dir):
    return drug_mentions_by_location(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_frequency_by_location(spark, tables_dir, out: str | None = None):
    """Mentions per drug and observed location, also written as CSV with a header."""
    result = cut_lineage(drug_frequency_by_location(*_tables(spark, tables_dir, "medications", "demographic")))
    write_csv(result, out or run_folder(spark, "drug_frequency_by_location"))
    return result


def run_drug_frequency_by_location_fixed(spark, tables_dir):
    return drug_frequency_by_location_fixed(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_frequency_by_location_upper(spark, tables_dir):
    return drug_frequency_by_location_upper(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_frequency_by_location_clean(spark, tables_dir):
    return drug_frequency_by_location_clean(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_users_by_location(spark, tables_dir):
    return drug_users_by_location(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_prevalence(spark, tables_dir):
    return drug_prevalence(*_tables(spark, tables_dir, "medications", "demographic"))


def run_drug_mentions_by_age_band(spark, tables_dir):
    return drug_mentions_by_age_band(*_tables(spark, tables_dir, "medications", "demographic", "age_ranges"))


def run_polypharmacy_by_age_band(spark, tables_dir):
    return polypharmacy_by_age_band(*_tables(spark, tables_dir, "medications", "demographic", "age_ranges"))


def run_unknown_drugs(spark, tables_dir):
    return unknown_drugs(*_tables(spark, tables_dir, "medications", "side_effects"))


def run_drug_pair_cooccurrence(spark, tables_dir):
    return drug_pair_cooccurrence(*_tables(spark, tables_dir, "medications"))


def run_drug_cooccurrence_components(spark, tables_dir):
    return drug_cooccurrence_components(*_tables(spark, tables_dir, "medications"))


def run_approx_distinct_drugs_by_location(spark, tables_dir):
    return approx_distinct_drugs_by_location(*_tables(spark, tables_dir, "medications", "demographic"))


def run_approx_respondents_by_drug(spark, tables_dir):
    return approx_respondents_by_drug(*_tables(spark, tables_dir, "medications"))


def run_approx_top_drugs(spark, tables_dir):
    return approx_top_drugs(*_tables(spark, tables_dir, "medications"))


def run_drug_name_variants(spark, tables_dir):
    return drug_name_variants(*_tables(spark, tables_dir, "medications"))
