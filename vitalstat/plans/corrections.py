"""Suggestions for drug names that the catalogue lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.functions.tokens import standard_name
from vitalstat.operators.mentions import explode_mentions, medication_lists
from vitalstat.sources.tables import cut_lineage, load_table

#: Edits that may lie between a name and its correction. Two cannot touch all three parts of a name.
MOST_EDITS = 2
_PARTS = MOST_EDITS + 1


def _bound(length: Column, part: Column) -> Column:
    """Where a part of a name of this length begins, from 0."""
    return F.floor(length * part / _PARTS).cast("int")


def _catalogue_keys(name: str) -> Column:
    """The parts of a correct name, each with the name's length and the part's number."""
    length = F.char_length(name)

    def key(part: Column) -> Column:
        start = _bound(length, part)
        return F.struct(length.alias("length"), part.alias("part"),
                        F.substring(name, start + 1, _bound(length, part + 1) - start).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), key)


def _lookup_keys(name: str) -> Column:
    """Where those parts can stand in a name with up to ``MOST_EDITS`` edits: as many keys for any length."""
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))

    def keys(change: Column) -> Column:
        length = F.char_length(name) + change
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), lambda part: F.transform(
            F.filter(shifts, lambda s: (_bound(length, part) + s >= 0)),
            lambda s: F.struct(length.alias("length"), part.alias("part"), F.substring(
                name, _bound(length, part) + s + 1, _bound(length, part + 1) - _bound(length, part)).alias("piece")))))

    return F.array_distinct(F.flatten(F.transform(F.filter(shifts, lambda c: F.char_length(name) + c > 0), keys)))


def unknown_drug_suggestions(medications: DataFrame, side_effects: DataFrame) -> DataFrame:
    """The catalogue names nearest to each mentioned name that the catalogue lacks.

    At most ``MOST_EDITS`` letters are inserted, deleted or replaced; all names at the least distance
    are given, and a name without any has one row without a suggestion. ``mentions`` counts how often
    the unknown name stands in the lists.

    Names are counted first. An unknown name is only compared with catalogue names that share a
    third of it at about the same place, since fewer edits than thirds leave one of them whole.
    """
    counts = (explode_mentions(medication_lists(medications)).select(standard_name("drug_name").alias("drug_name"))
              .where(F.col("drug_name") != "").groupBy("drug_name").agg(F.count("*").alias("mentions")))
    names = side_effects.select(standard_name("drug_name").alias("suggestion")).where(F.col("suggestion") != "").distinct()
    unknown = cut_lineage(counts.join(names, F.col("drug_name") == F.col("suggestion"), "left_anti"))
    known = names.select("suggestion", F.inline(_catalogue_keys("suggestion")))
    pairs = (unknown.select("drug_name", F.inline(_lookup_keys("drug_name"))).join(known, ["length", "part", "piece"])
             .select("drug_name", "suggestion").distinct()
             .withColumn("distance", F.levenshtein("drug_name", "suggestion", MOST_EDITS)).where(F.col("distance") >= 0))
    nearest = F.rank().over(Window.partitionBy("drug_name").orderBy("distance"))
    best = pairs.withColumn("place", nearest).where(F.col("place") == 1).drop("place")
    return unknown.join(best, "drug_name", "left").select("drug_name", "mentions", "suggestion", "distance")


def run_unknown_drug_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_drug_suggestions(load_table(spark, tables_dir, "medications"), load_table(spark, tables_dir, "side_effects"))
