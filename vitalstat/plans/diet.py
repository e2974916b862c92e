"""Diet, questionnaire and household analyses.

Analyses defined over matching row *pairs* (every questionnaire or diet row of a respondent
paired with every row on the other side) collapse one side to a single row per respondent
holding counts and sums, and join the other side to it N:1. The mean over pairs is then a
ratio of weighted sums, so repeated rows weigh in exactly as pairs would, and a respondent
with many rows never multiplies the join output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn, plain_seqn, seqn_text
from vitalstat.functions.labels import NON_VEGAN, VEGAN, severity_level
from vitalstat.operators.bands import join_bands
from vitalstat.operators.mentions import explode_mentions, medication_lists
from vitalstat.operators.topk import top_k
from vitalstat.plans._sql import mentions_cte, numeric_key, severity
from vitalstat.schemas import NUTRIENTS
from vitalstat.sources.files import read_delimited_fields, write_csv
from vitalstat.sources.tables import cut_lineage, load_table, run_folder


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _nutrient_sums(diet: DataFrame, key: str = "seqn") -> DataFrame:
    """Per respondent key: diet rows and, per nutrient, the sum and count of non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for x in NUTRIENTS:
        aggs += [F.sum(x).alias(f"_s_{x}"), F.count(x).alias(f"_c_{x}")]
    return diet.groupBy(key).agg(*aggs)


def _weighted_means(weight: Column | None = None) -> list[Column]:
    """Pair means of each nutrient from per-respondent sums, each pair weighted by ``weight``."""
    out = []
    for x in NUTRIENTS:
        s, c = F.col(f"_s_{x}"), F.col(f"_c_{x}")
        if weight is not None:
            s, c = F.when(weight > 0, weight * s), weight * c
        out.append(_safe_ratio(F.sum(s), F.sum(c)).alias(f"avg_{x}"))
    return out


def _lists(medications: DataFrame) -> DataFrame:
    return medication_lists(medications).where(F.col("seqn").isNotNull())


def _nutrient_avgs_sql(prefix: str = "") -> str:
    return ", ".join(f"avg({prefix}{x}) AS avg_{x}" for x in NUTRIENTS)

# ---------------------------------------------------------------- per drug


def drug_frequency_by_diet(medications: DataFrame, questionnaire: DataFrame, *, clean: bool = False,
                           positive_is_vegan: bool = True) -> DataFrame:
    """Mention-questionnaire pairs per drug, split by milk-diet code (positive labelled vegan).

    Pairs with a NULL milk-diet code are dropped; both columns always exist.
    """
    positive, other = (VEGAN, NON_VEGAN) if positive_is_vegan else (NON_VEGAN, VEGAN)
    groups = (questionnaire.where(F.col("milk_diet").isNotNull() & F.col("seqn").isNotNull())
              .groupBy("seqn").agg(F.count_if(F.col("milk_diet") > 0).alias(f"_{positive}"),
                                   F.count_if(F.col("milk_diet") <= 0).alias(f"_{other}")))
    pairs = explode_mentions(_lists(medications).join(groups, "seqn"), clean=clean)
    return (pairs.groupBy("drug_name")
            .agg(F.sum(f"_{NON_VEGAN}").alias(NON_VEGAN), F.sum(f"_{VEGAN}").alias(VEGAN))
            .orderBy("drug_name"))


def _diet_split_sql(cleaned: bool) -> str:
    return f"""
WITH {mentions_cte(cleaned=cleaned)}
SELECT m.drug_name, count(*) FILTER (WHERE q.milk_diet <= 0) AS non_vegan,
       count(*) FILTER (WHERE q.milk_diet > 0) AS vegan
FROM mentions m JOIN questionnaire q ON m.seqn = q.seqn WHERE q.milk_diet IS NOT NULL
GROUP BY m.drug_name ORDER BY m.drug_name
"""


DRUG_FREQUENCY_BY_DIET_SQL = _diet_split_sql(False)
DRUG_FREQUENCY_BY_DIET_CLEAN_SQL = _diet_split_sql(True)


def nutrient_intake_by_drug(medications: DataFrame, diet: DataFrame, *, clean: bool = False) -> DataFrame:
    """Mean of each nutrient over the mention-diet pairs of every drug, NULLs skipped per nutrient."""
    sums = _nutrient_sums(diet.where(F.col("seqn").isNotNull()))
    pairs = explode_mentions(_lists(medications).join(sums, "seqn"), clean=clean)
    return pairs.groupBy("drug_name").agg(*_weighted_means()).orderBy("drug_name")


def _nutrient_by_drug_sql(cleaned: bool) -> str:
    return f"""
WITH {mentions_cte(cleaned=cleaned)}
SELECT m.drug_name, {_nutrient_avgs_sql('d.')}
FROM mentions m JOIN diet d ON m.seqn = d.seqn GROUP BY m.drug_name ORDER BY m.drug_name
"""


NUTRIENT_INTAKE_BY_DRUG_SQL = _nutrient_by_drug_sql(False)
NUTRIENT_INTAKE_BY_DRUG_CLEAN_SQL = _nutrient_by_drug_sql(True)


def junk_food_severity_by_drug(medications: DataFrame, questionnaire: DataFrame, max_average: int, *,
                               clean: bool = False) -> DataFrame:
    """Mean junk-food frequency (NULL as 0) over each drug's pairs, kept when at most ``max_average``.

    ``max_average`` is a required integer ceiling, inclusive.
    """
    if not isinstance(max_average, int) or isinstance(max_average, bool):
        raise TypeError("max_average must be an integer")
    sums = (questionnaire.where(F.col("seqn").isNotNull()).groupBy("seqn")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(F.coalesce(F.col("junk_food_frequency"), F.lit(0))).alias("_s")))
    pairs = explode_mentions(_lists(medications).join(sums, "seqn"), clean=clean)
    mean = (F.sum("_s") / F.sum("_n")).alias("avg_junk_food_frequency")
    return (pairs.groupBy("drug_name").agg(mean)
            .where(F.col("avg_junk_food_frequency") <= F.lit(max_average))
            .withColumn("severity_level", severity_level("avg_junk_food_frequency"))
            .orderBy("drug_name"))


def _junk_by_drug_sql(cleaned: bool) -> str:
    return f"""
WITH {mentions_cte(cleaned=cleaned)},
means AS (SELECT m.drug_name, avg(coalesce(q.junk_food_frequency, 0)) AS avg_junk_food_frequency
          FROM mentions m JOIN questionnaire q ON m.seqn = q.seqn GROUP BY m.drug_name)
SELECT drug_name, avg_junk_food_frequency, {severity('avg_junk_food_frequency')} AS severity_level
FROM means WHERE avg_junk_food_frequency <= 30 ORDER BY drug_name
"""


JUNK_FOOD_SEVERITY_BY_DRUG_SQL = _junk_by_drug_sql(False)
JUNK_FOOD_SEVERITY_BY_DRUG_CLEAN_SQL = _junk_by_drug_sql(True)

# ---------------------------------------------------------------- per location, band and group


def _demographic_weights(demographic: DataFrame, *cols: str) -> DataFrame:
    return demographic.groupBy("seqn", *cols).agg(F.count(F.lit(1)).alias("_w"))


def nutrient_intake_by_location(diet: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mean nutrients over diet-demographic pairs (numeric seqn match) per location."""
    keyed = diet.withColumn("_key", numeric_seqn("seqn")).where(F.col("_key").isNotNull())
    sums = _nutrient_sums(keyed, "_key")
    weights = _demographic_weights(demographic, "location")
    pairs = weights.join(sums, weights["seqn"] == sums["_key"])
    return (pairs.groupBy("location").agg(*_weighted_means(F.col("_w")))
            .orderBy(F.col("location").asc_nulls_first()))


NUTRIENT_INTAKE_BY_LOCATION_SQL = f"""
SELECT g.location, {_nutrient_avgs_sql('d.')}
FROM diet d JOIN demographic g ON {numeric_key('d.seqn')} = g.seqn
GROUP BY g.location ORDER BY g.location NULLS FIRST
"""


def nutrient_intake_by_diet_group(diet: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Mean nutrients over diet-questionnaire pairs for positive and non-positive milk-diet codes.

    Both groups always appear; a group without pairs has 0 pairs and NULL means.
    """
    groups = (questionnaire.where(F.col("milk_diet").isNotNull() & F.col("seqn").isNotNull())
              .groupBy("seqn").agg(F.count_if(F.col("milk_diet") > 0).alias("_vegan"),
                                   F.count_if(F.col("milk_diet") <= 0).alias("_non_vegan")))
    joined = _nutrient_sums(diet.where(F.col("seqn").isNotNull())).join(groups, "seqn")
    rows = []
    for label, weight in ((VEGAN, "_vegan"), (NON_VEGAN, "_non_vegan")):
        w = F.col(weight)
        rows.append(joined.agg(
            F.coalesce(F.sum(w * F.col("_rows")), F.lit(0)).alias("pairs"), *_weighted_means(w))
            .select(F.lit(label).alias("diet_group"), "*"))
    return rows[0].unionByName(rows[1])


NUTRIENT_INTAKE_BY_DIET_GROUP_SQL = f"""
WITH pairs AS (SELECT CASE WHEN q.milk_diet > 0 THEN 'vegan' ELSE 'non_vegan' END AS diet_group, d.*
               FROM diet d JOIN questionnaire q ON d.seqn = q.seqn WHERE q.milk_diet IS NOT NULL),
groups AS (SELECT * FROM (VALUES ('vegan'), ('non_vegan')) t(diet_group))
SELECT g.diet_group, count(p.diet_group) AS pairs, {_nutrient_avgs_sql('p.')}
FROM groups g LEFT JOIN pairs p ON g.diet_group = p.diet_group GROUP BY g.diet_group
"""


def _junk_sums_by_plain_key(questionnaire: DataFrame) -> DataFrame:
    keyed = questionnaire.withColumn("_key", plain_seqn("seqn")).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(F.col("junk_food_frequency"), F.lit(0))).alias("_s"))


def junk_food_by_age_band(questionnaire: DataFrame, demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Mean junk-food frequency (NULL as 0) over questionnaire-demographic pairs per age band."""
    banded = join_bands(demographic.select("seqn", "age"), bands, "age")
    weights = _demographic_weights(banded, "age_range")
    pairs = weights.join(_junk_sums_by_plain_key(questionnaire), F.col("seqn") == F.col("_key"))
    w = F.col("_w")
    return (pairs.groupBy("age_range")
            .agg(F.sum(w * F.col("_n")).alias("pairs"),
                 (F.sum(w * F.col("_s")) / F.sum(w * F.col("_n"))).alias("avg_junk_food_frequency"))
            .orderBy("age_range"))


JUNK_FOOD_BY_AGE_BAND_SQL = """
SELECT b.age_range, count(*) AS pairs, avg(coalesce(q.junk_food_frequency, 0)) AS avg_junk_food_frequency
FROM questionnaire q JOIN demographic d ON q.seqn = CAST(d.seqn AS VARCHAR)
JOIN age_ranges b ON d.age BETWEEN b.min_age AND b.max_age
GROUP BY b.age_range ORDER BY b.age_range
"""


def junk_food_severity_by_location(questionnaire: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mean junk-food frequency (NULL as 0) per location over pairs, with its severity label."""
    weights = _demographic_weights(demographic, "location")
    pairs = weights.join(_junk_sums_by_plain_key(questionnaire), F.col("seqn") == F.col("_key"))
    w = F.col("_w")
    mean = (F.sum(w * F.col("_s")) / F.sum(w * F.col("_n"))).alias("avg_junk_food_frequency")
    return (pairs.groupBy("location").agg(mean)
            .withColumn("severity_level", severity_level("avg_junk_food_frequency"))
            .orderBy(F.col("location").asc_nulls_first()))


JUNK_FOOD_SEVERITY_BY_LOCATION_SQL = f"""
WITH means AS (SELECT d.location, avg(coalesce(q.junk_food_frequency, 0)) AS avg_junk_food_frequency
               FROM questionnaire q JOIN demographic d ON q.seqn = CAST(d.seqn AS VARCHAR) GROUP BY d.location)
SELECT location, avg_junk_food_frequency, {severity('avg_junk_food_frequency')} AS severity_level
FROM means ORDER BY location NULLS FIRST
"""


def sugar_by_severity_level(questionnaire: DataFrame, diet: DataFrame) -> DataFrame:
    """Mean sugar over questionnaire-diet pairs per severity label of the pair's junk-food frequency."""
    labelled = (questionnaire.where(F.col("seqn").isNotNull())
                .withColumn("severity_level",
                            severity_level(F.coalesce(F.col("junk_food_frequency"), F.lit(0))))
                .groupBy("seqn", "severity_level").agg(F.count(F.lit(1)).alias("_w")))
    sugar = (diet.where(F.col("seqn").isNotNull()).groupBy("seqn")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("sugar").alias("_s"), F.count("sugar").alias("_c")))
    pairs = labelled.join(sugar, "seqn")
    w = F.col("_w")
    return pairs.groupBy("severity_level").agg(
        F.sum(w * F.col("_n")).alias("pairs"),
        _safe_ratio(F.sum(w * F.col("_s")), F.sum(w * F.col("_c"))).alias("avg_sugar"))


SUGAR_BY_SEVERITY_LEVEL_SQL = f"""
SELECT {severity('coalesce(q.junk_food_frequency, 0)')} AS severity_level, count(*) AS pairs, avg(d.sugar) AS avg_sugar
FROM questionnaire q JOIN diet d ON q.seqn = d.seqn GROUP BY 1
"""

# ---------------------------------------------------------------- living space


def space_per_person_by_location(questionnaire: DataFrame, demographic: DataFrame) -> DataFrame:
    """Mean rooms per household member over questionnaire-demographic pairs per location."""
    q = (questionnaire.withColumn("_key", plain_seqn("seqn"))
         .where(F.col("_key").isNotNull() & F.col("rooms").isNotNull())
         .groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("rooms").alias("_r")))
    households = demographic.where(F.col("family_members").isNotNull() & (F.col("family_members") != 0))
    weights = _demographic_weights(households, "location", "family_members")
    pairs = weights.join(q, F.col("seqn") == F.col("_key"))
    w = F.col("_w")
    return (pairs.groupBy("location")
            .agg(F.sum(w * F.col("_n")).alias("pairs"),
                 (F.sum(w * F.col("_r") / F.col("family_members")) / F.sum(w * F.col("_n")))
                 .alias("avg_rooms_per_person"))
            .orderBy(F.col("location").asc_nulls_first()))


SPACE_PER_PERSON_BY_LOCATION_SQL = """
SELECT d.location, count(*) AS pairs, avg(q.rooms / d.family_members) AS avg_rooms_per_person
FROM questionnaire q JOIN demographic d ON q.seqn = CAST(d.seqn AS VARCHAR)
WHERE q.rooms IS NOT NULL AND d.family_members IS NOT NULL AND d.family_members <> 0
GROUP BY d.location ORDER BY d.location NULLS FIRST
"""


def _room_pairs(households: DataFrame, questionnaire: DataFrame) -> DataFrame:
    d = (households.where(F.col("family_members").isNotNull() & (F.col("family_members") != 0))
         .select(seqn_text("seqn").alias("seqn"), "family_members"))
    q = questionnaire.where(F.col("rooms").isNotNull() & F.col("seqn").isNotNull()).select("seqn", "rooms")
    ratio = (F.col("rooms").cast("double") / F.col("family_members").cast("double")).alias("rooms_per_person")
    return q.join(d, "seqn").select("seqn", ratio, "rooms")


def space_per_person(households: DataFrame, questionnaire: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` questionnaire-household pairs with the most rooms per member; ties by seqn text.

    ``households`` needs ``seqn`` (integer or its plain text) and ``family_members``.
    """
    pairs = _room_pairs(households, questionnaire).select("seqn", "rooms_per_person")
    return top_k(pairs, [F.col("rooms_per_person").desc(), F.col("seqn").asc()], k)


def crowded_households(households: DataFrame, questionnaire: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs with the fewest rooms per member (no rooms at all excluded); ties by seqn text."""
    pairs = _room_pairs(households, questionnaire).where(F.col("rooms") != 0).select("seqn", "rooms_per_person")
    return top_k(pairs, [F.col("rooms_per_person").asc(), F.col("seqn").asc()], k)


def _room_top_sql(order: str, extra: str = "") -> str:
    return f"""
SELECT q.seqn, CAST(q.rooms AS DOUBLE) / d.family_members AS rooms_per_person
FROM questionnaire q JOIN demographic d ON q.seqn = CAST(d.seqn AS VARCHAR)
WHERE q.rooms IS NOT NULL AND d.family_members IS NOT NULL AND d.family_members <> 0 {extra}
ORDER BY rooms_per_person {order}, q.seqn ASC LIMIT 20
"""


SPACE_PER_PERSON_SQL = _room_top_sql("DESC")
CROWDED_HOUSEHOLDS_SQL = _room_top_sql("ASC", "AND q.rooms <> 0")

# ---------------------------------------------------------------- respondent profile


def respondent_profile(demographic: DataFrame, questionnaire: DataFrame, diet: DataFrame,
                       medications: DataFrame) -> DataFrame:
    """One row per respondent id: its best demographic row, rooms and its diet and medication rows.

    Among repeated demographic rows the greatest by (insurance, age, location, household,
    income) wins, NULL and NaN ranking lowest. Every side is reduced to one row per id
    before the joins.
    """
    amount = F.col("insurance_amount")
    rank_amount = F.when(~F.isnan(amount), amount)
    best = demographic.groupBy("seqn").agg(F.max(F.struct(
        rank_amount.alias("k"), "age", "location", "family_members", "income", "insurance_amount")).alias("_b"))
    rooms = (questionnaire.withColumn("_key", plain_seqn("seqn")).where(F.col("_key").isNotNull())
             .groupBy("_key").agg(F.max("rooms").alias("rooms")))
    diets = (diet.withColumn("_key", plain_seqn("seqn")).where(F.col("_key").isNotNull())
             .groupBy("_key").agg(F.count(F.lit(1)).alias("diet_rows")))
    meds = (medications.withColumn("_key", numeric_seqn("seqn")).where(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.count(F.lit(1)).alias("medication_rows")))
    out = best
    for side in (rooms, diets, meds):
        out = out.join(side.withColumnRenamed("_key", "seqn"), "seqn", "left")
    return out.select(
        "seqn", *[F.col(f"_b.{c}").alias(c) for c in
                  ("family_members", "location", "income", "insurance_amount", "age")],
        "rooms", F.coalesce("diet_rows", F.lit(0)).alias("diet_rows"),
        F.coalesce("medication_rows", F.lit(0)).alias("medication_rows"))


RESPONDENT_PROFILE_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seqn ORDER BY
      CASE WHEN isnan(insurance_amount) THEN NULL ELSE insurance_amount END DESC NULLS LAST,
      age DESC NULLS LAST, location DESC NULLS LAST, family_members DESC NULLS LAST,
      income DESC NULLS LAST, insurance_amount DESC NULLS LAST) AS rn FROM demographic) WHERE rn = 1),
rooms AS (SELECT seqn, max(rooms) AS rooms FROM questionnaire GROUP BY seqn),
diets AS (SELECT seqn, count(*) AS n FROM diet GROUP BY seqn),
meds AS (SELECT {numeric_key('seqn')} AS k, count(*) AS n FROM medications GROUP BY 1)
SELECT b.seqn, b.family_members, b.location, b.income, b.insurance_amount, b.age, r.rooms,
       coalesce(dt.n, 0) AS diet_rows, coalesce(m.n, 0) AS medication_rows
FROM best b LEFT JOIN rooms r ON r.seqn = CAST(b.seqn AS VARCHAR)
LEFT JOIN diets dt ON dt.seqn = CAST(b.seqn AS VARCHAR) LEFT JOIN meds m ON m.k = b.seqn
"""

def diet_recall_conflicts(diet: DataFrame) -> DataFrame:
    """Respondent ids with more than one dietary recall, and how many of their recalls differ.

    ``distinct_recalls`` counts distinct full rows (NULLs equal, NaN equal to NaN); exact
    repeats give 1, corrected or second recalls more.
    """
    per_row = diet.where(F.col("seqn").isNotNull()).groupBy(*diet.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("seqn")
            .agg(F.sum("_copies").alias("recalls"), F.count(F.lit(1)).alias("distinct_recalls"))
            .where(F.col("recalls") > 1))


DIET_RECALL_CONFLICTS_SQL = """
SELECT seqn, CAST(sum(c) AS BIGINT) AS recalls, count(*) AS distinct_recalls
FROM (SELECT seqn, carbohydrates, sugar, calcium, water_intake, count(*) AS c
      FROM diet WHERE seqn IS NOT NULL GROUP BY ALL)
GROUP BY seqn HAVING sum(c) > 1
"""

# ---------------------------------------------------------------- clustering


def nutrient_profile_clusters(diet: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group respondents (diet seqn texts) into ``k`` clusters of similar mean nutrient intake.

    Each respondent's profile is the mean of its diet rows per nutrient; missing or NaN
    means are imputed with the nutrient's median. Profiles are log-scaled (intakes are
    skewed, with rare 40x outliers) and standardised before k-means (k-means|| start).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    profile = cut_lineage(diet.where(F.col("seqn").isNotNull()).groupBy("seqn")
                          .agg(*[F.avg(x).alias(x) for x in NUTRIENTS]))
    logged = profile.select("seqn", *NUTRIENTS, *[
        F.log1p(F.greatest(F.col(x), F.lit(0.0))).alias(f"_log_{x}") for x in NUTRIENTS])
    logs = [f"_log_{x}" for x in NUTRIENTS]
    filled = [f"_fill_{x}" for x in NUTRIENTS]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=logs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("seqn", F.col("cluster").cast("int"), *NUTRIENTS)

# ---------------------------------------------------------------- job functions


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def run_drug_frequency_by_diet(spark, tables_dir, out: str | None = None):
    """Mentions by milk-diet group per drug, also written as CSV with a header."""
    result = drug_frequency_by_diet(*_t(spark, tables_dir, "medications", "questionnaire"))
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "drug_frequency_by_diet"))
    return result


def run_drug_frequency_by_diet_clean(spark, tables_dir):
    return drug_frequency_by_diet(*_t(spark, tables_dir, "medications", "questionnaire"), clean=True)


def run_nutrient_intake_by_drug(spark, tables_dir, out: str | None = None):
    """Mean nutrients per drug, also written as CSV with a header."""
    result = nutrient_intake_by_drug(*_t(spark, tables_dir, "medications", "diet"))
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "nutrient_intake_by_drug"))
    return result


def run_nutrient_intake_by_drug_clean(spark, tables_dir):
    return nutrient_intake_by_drug(*_t(spark, tables_dir, "medications", "diet"), clean=True)


def run_junk_food_severity_by_drug(spark, tables_dir, max_average: int, out: str | None = None):
    """Junk-food severity per drug under an integer ceiling, also written as CSV with a header."""
    result = junk_food_severity_by_drug(*_t(spark, tables_dir, "medications", "questionnaire"), max_average)
    result = cut_lineage(result)
    write_csv(result, out or run_folder(spark, "junk_food_severity_by_drug"))
    return result


def run_junk_food_severity_by_drug_clean(spark, tables_dir, max_average: int):
    return junk_food_severity_by_drug(*_t(spark, tables_dir, "medications", "questionnaire"), max_average,
                                      clean=True)


def run_nutrient_intake_by_location(spark, tables_dir):
    return nutrient_intake_by_location(*_t(spark, tables_dir, "diet", "demographic"))


def run_nutrient_intake_by_diet_group(spark, tables_dir):
    return nutrient_intake_by_diet_group(*_t(spark, tables_dir, "diet", "questionnaire"))


def run_junk_food_by_age_band(spark, tables_dir):
    return junk_food_by_age_band(*_t(spark, tables_dir, "questionnaire", "demographic", "age_ranges"))


def run_junk_food_severity_by_location(spark, tables_dir):
    return junk_food_severity_by_location(*_t(spark, tables_dir, "questionnaire", "demographic"))


def run_sugar_by_severity_level(spark, tables_dir):
    return sugar_by_severity_level(*_t(spark, tables_dir, "questionnaire", "diet"))


def run_space_per_person_by_location(spark, tables_dir):
    return space_per_person_by_location(*_t(spark, tables_dir, "questionnaire", "demographic"))


def run_crowded_households(spark, tables_dir):
    demographic, questionnaire = _t(spark, tables_dir, "demographic", "questionnaire")
    return crowded_households(demographic, questionnaire)


def run_space_per_person(spark: SparkSession, demographic_lines: str, questionnaire_lines: str,
                         k: int = 20) -> DataFrame:
    """Top rooms per member from header-less delimited files, fields taken by position.

    Demographic lines hold seqn and household size in fields 0 and 1; questionnaire lines
    hold seqn and rooms in fields 0 and 1.
    """
    households = read_delimited_fields(spark, demographic_lines, {"seqn": 0, "family_members": 1},
                                       {"family_members": "int"})
    questionnaire = read_delimited_fields(spark, questionnaire_lines, {"seqn": 0, "rooms": 1}, {"rooms": "int"})
    return space_per_person(households, questionnaire, k)


def run_respondent_profile(spark, tables_dir):
    return respondent_profile(*_t(spark, tables_dir, "demographic", "questionnaire", "diet", "medications"))


def run_nutrient_profile_clusters(spark, tables_dir):
    return nutrient_profile_clusters(*_t(spark, tables_dir, "diet"))


def run_diet_recall_conflicts(spark, tables_dir):
    return diet_recall_conflicts(*_t(spark, tables_dir, "diet"))
