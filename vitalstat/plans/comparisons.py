"""Fair comparisons: users of a drug against everyone else, and locations with the same age mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.operators.bands import join_bands
from vitalstat.operators.mentions import drugs_held
from vitalstat.plans._sql import BANDED_DEMOGRAPHIC, HELD_CTE
from vitalstat.sources.tables import cut_lineage, load_table

NUTRIENTS = ("carbohydrates", "sugar", "calcium", "water_intake")


def nutrient_difference_by_drug(medications: DataFrame, diet: DataFrame) -> DataFrame:
    """Mean intakes of the respondents who mention a drug and of all others, per drug and nutrient.

    A respondent's intake is the mean over their diet rows. ``standard_error`` is that of the
    difference of the two means, from both sample variances; it is null if a group has fewer than
    two respondents.

    Nobody is paired with the drugs they do not take. Counts, sums and sums of squares are taken of
    the users only; those of the others are what is left of the totals. Intakes count from
    the overall mean, so that the differences keep their digits.
    """
    values = [F.avg(F.when(~F.isnan(n), F.col(n))).alias(n) for n in NUTRIENTS]
    intakes = cut_lineage(diet.where(F.col("seqn").isNotNull()).groupBy("seqn").agg(*values))
    means = intakes.agg(*[F.avg(n).alias(n) for n in NUTRIENTS]).first()
    centred = intakes.select("seqn", *[(F.col(n) - F.lit(means[n])).alias(n) for n in NUTRIENTS])
    sums = [f(n) for n in NUTRIENTS for f in (
        lambda n: F.count(n).alias(f"{n}_n"), lambda n: F.sum(n).alias(f"{n}_s"),
        lambda n: F.sum(F.col(n) * F.col(n)).alias(f"{n}_q"))]
    total = centred.agg(*sums).first()
    users = drugs_held(medications, F.col("seqn"), "seqn").join(centred, "seqn").groupBy("drug_name").agg(*sums)

    def nutrient(name: str) -> F.Column:
        parts = [(f"{name}_{x}", F.coalesce(F.lit(total[f"{name}_{x}"]), F.lit(0))) for x in "nsq"]
        return F.struct(F.lit(name).alias("nutrient"), F.lit(means[name]).alias("mean"),
                        *[F.col(c).alias(a) for (c, _), a in zip(parts, "nsq")],
                        *[(t - F.coalesce(F.col(c), F.lit(0))).alias(a) for (c, t), a in zip(parts, ("on", "os", "oq"))])

    long = users.select("drug_name", F.inline(F.array(*map(nutrient, NUTRIENTS)))).where(F.col("n") > 0)

    def variance(n: str, s: str, q: str) -> F.Column:
        spread = F.greatest(F.col(q) - F.col(s) * F.col(s) / F.col(n), F.lit(0.0))
        return F.when(F.col(n) > 1, spread / (F.col(n) - 1))

    error = F.sqrt(variance("n", "s", "q") / F.col("n") + variance("on", "os", "oq") / F.nullif("on", F.lit(0)))
    return long.select(
        "drug_name", "nutrient", F.col("n").alias("users"), F.col("on").alias("others"),
        (F.col("mean") + F.col("s") / F.col("n")).alias("avg_users"),
        F.when(F.col("on") > 0, F.col("mean") + F.col("os") / F.nullif("on", F.lit(0))).alias("avg_others"),
        error.alias("standard_error"))


NUTRIENT_DIFFERENCE_BY_DRUG_SQL = f"""
WITH {HELD_CTE},
intakes AS (
  SELECT seqn, nutrient, avg(value) FILTER (WHERE NOT isnan(value)) AS value
  FROM (SELECT seqn, unnest({list(NUTRIENTS)}) AS nutrient, unnest([{', '.join(NUTRIENTS)}]) AS value FROM diet
        WHERE seqn IS NOT NULL) GROUP BY seqn, nutrient),
drugs AS (SELECT DISTINCT drug_name FROM held_by_text),
judged AS (
  SELECT d.drug_name, i.nutrient, i.value, h.seqn IS NOT NULL AS uses
  FROM drugs d CROSS JOIN intakes i LEFT JOIN held_by_text h ON h.seqn = i.seqn AND h.drug_name = d.drug_name
  WHERE i.value IS NOT NULL)
SELECT drug_name, nutrient, count(*) FILTER (WHERE uses) AS users, count(*) FILTER (WHERE NOT uses) AS others,
       avg(value) FILTER (WHERE uses) AS avg_users, avg(value) FILTER (WHERE NOT uses) AS avg_others,
       sqrt(var_samp(value) FILTER (WHERE uses) / count(*) FILTER (WHERE uses)
            + var_samp(value) FILTER (WHERE NOT uses) / count(*) FILTER (WHERE NOT uses)) AS standard_error
FROM judged GROUP BY drug_name, nutrient HAVING count(*) FILTER (WHERE uses) > 0
"""


def age_standardized_drug_use(demographic: DataFrame, medications: DataFrame, bands: DataFrame) -> DataFrame:
    """Share of each location's persons that use a drug, as it is and with the whole survey's age mix.

    A person is a distinct (seqn, location, age) with an age in one of the ``bands``. The
    standardized share weighs the shares within age bands by all persons of the band, wherever they
    live, over the bands that have persons in the location.

    Persons are counted by location and single year of age first; bands only meet those counts.
    """
    banded_ages = join_bands(demographic.select("age").distinct(), bands, "age")
    persons = cut_lineage(demographic.select("seqn", "location", "age").distinct()
                          .join(banded_ages.select("age").distinct(), "age"))
    by_age = persons.groupBy("location", "age").agg(F.count("*").alias("persons"))
    by_band = by_age.join(banded_ages, "age").groupBy("location", "age_range").agg(F.sum("persons").alias("persons"))
    weights = by_band.groupBy("age_range").agg(F.sum("persons").alias("weight"))
    strata = by_band.join(weights, "age_range").select(F.col("location").alias("place"), "age_range", "persons", "weight")
    places = (by_age.groupBy(F.col("location").alias("place")).agg(F.sum("persons").alias("persons"))
              .join(strata.groupBy(F.col("place").alias("p")).agg(F.sum("weight").alias("weights")),
                    F.col("place").eqNullSafe(F.col("p"))).drop("p"))

    held = drugs_held(medications, numeric_seqn("seqn")).withColumnRenamed("respondent", "seqn")
    used = cut_lineage(held.join(persons, "seqn").groupBy("drug_name", "location", "age").agg(F.count("*").alias("users")))
    same_place = F.col("location").eqNullSafe(F.col("place"))
    crude = (used.groupBy("drug_name", "location").agg(F.sum("users").alias("users")).join(places, same_place)
             .select("drug_name", "location", "users", (F.col("users") / F.col("persons")).alias("crude_share"), "weights"))
    in_band = used.join(banded_ages, "age").groupBy("drug_name", "location", "age_range").agg(F.sum("users").alias("users"))
    weighted = (in_band.join(strata.withColumnRenamed("age_range", "band"), same_place & (F.col("age_range") == F.col("band")))
                .groupBy(F.col("drug_name").alias("drug"), "place")
                .agg(F.sum(F.col("weight") * F.col("users") / F.col("persons")).alias("weighted")))
    return (crude.join(weighted, (F.col("drug_name") == F.col("drug")) & same_place)
            .select("drug_name", "location", "users", "crude_share",
                    (F.col("weighted") / F.col("weights")).alias("standardized_share")))


AGE_STANDARDIZED_DRUG_USE_SQL = f"""
WITH {HELD_CTE},{BANDED_DEMOGRAPHIC},
persons AS (SELECT DISTINCT seqn, location, age FROM banded),
person_bands AS (SELECT DISTINCT seqn, location, age, age_range FROM banded),
places AS (SELECT location, count(*) AS persons FROM persons GROUP BY location),
weights AS (SELECT age_range, count(*) AS weight FROM person_bands GROUP BY age_range),
strata AS (SELECT location, age_range, count(*) AS persons FROM person_bands GROUP BY location, age_range),
users AS (SELECT drug_name, location, count(*) AS users FROM persons JOIN held USING (seqn) GROUP BY ALL),
banded_users AS (SELECT drug_name, location, age_range, count(*) AS users FROM person_bands JOIN held USING (seqn) GROUP BY ALL)
SELECT u.drug_name, u.location, u.users, u.users / p.persons AS crude_share,
       sum(w.weight * coalesce(b.users, 0) / s.persons) / sum(w.weight) AS standardized_share
FROM users u JOIN places p ON u.location IS NOT DISTINCT FROM p.location
JOIN strata s ON u.location IS NOT DISTINCT FROM s.location JOIN weights w ON s.age_range = w.age_range
LEFT JOIN banded_users b ON b.drug_name = u.drug_name AND b.location IS NOT DISTINCT FROM u.location AND b.age_range = s.age_range
GROUP BY u.drug_name, u.location, u.users, p.persons
"""


def run_nutrient_difference_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nutrient_difference_by_drug(load_table(spark, tables_dir, "medications"), load_table(spark, tables_dir, "diet"))


def run_age_standardized_drug_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_standardized_drug_use(*[load_table(spark, tables_dir, t) for t in ("demographic", "medications", "age_ranges")])
