"""Medication row quality and linkage to the demographic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import NUMERIC_TEXT, numeric_seqn, plain_seqn
from vitalstat.functions.tokens import split_list
from vitalstat.plans._sql import numeric_key, trim_spaces
from vitalstat.sources.tables import load_table, run_folder

MEDICATION_COLUMNS = ["seqn", "medicine_count", "drug_names"]

# Reasons a medication row is quarantined, in the order they are tested.
QUARANTINE_REASONS = ("seqn_null", "seqn_not_numeric", "drug_names_null", "drug_names_empty")

# How a medication row links to demographic.
MATCH_KINDS = ("exact", "numeric", "none")


def medicine_count_mismatch(medications: DataFrame) -> DataFrame:
    """Rows whose reported medicine count is NULL or differs from the number of listed tokens."""
    counted = (medications.where(F.col("drug_names").isNotNull())
               .withColumn("tokens", F.size(split_list("drug_names"))))
    return (counted.where(F.col("medicine_count").isNull() | (F.col("medicine_count") != F.col("tokens")))
            .select(*MEDICATION_COLUMNS, "tokens"))


MEDICINE_COUNT_MISMATCH_SQL = """
WITH c AS (SELECT *, CAST(CASE WHEN drug_names <> '' AND regexp_replace(drug_names, ';+$', '') = '' THEN 0
                          ELSE len(string_split(regexp_replace(drug_names, ';+$', ''), ';')) END AS INTEGER) AS tokens
           FROM medications WHERE drug_names IS NOT NULL)
SELECT seqn, medicine_count, drug_names, tokens FROM c
WHERE medicine_count IS NULL OR medicine_count <> tokens
"""


def quarantine_reason(medications: DataFrame) -> DataFrame:
    """Every row with the first reason it is unusable, NULL when it is usable."""
    seqn, names = F.col("seqn"), F.col("drug_names")
    named = F.filter(F.split(names, ";", -1), lambda t: F.trim(t) != F.lit(""))
    reason = (F.when(seqn.isNull(), F.lit("seqn_null"))
              .when(~F.trim(seqn).rlike(NUMERIC_TEXT), F.lit("seqn_not_numeric"))
              .when(names.isNull(), F.lit("drug_names_null"))
              .when(F.size(named) == 0, F.lit("drug_names_empty")))
    return medications.select(*MEDICATION_COLUMNS, reason.alias("reason"))


def quarantine_medications(spark: SparkSession, medications: DataFrame, folder: str) -> DataFrame:
    """Write usable rows to ``folder/table=clean`` and rejected ones to ``folder/table=quarantine``.

    Both are written in one pass over the rows. Returns them as written; the reason is NULL
    for clean rows.
    """
    checked = quarantine_reason(medications)
    table = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("table", table).write.partitionBy("table").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).select(*checked.columns)


QUARANTINE_MEDICATIONS_SQL = f"""
SELECT seqn, medicine_count, drug_names,
  CASE WHEN seqn IS NULL THEN 'seqn_null'
       WHEN NOT regexp_full_match({trim_spaces('seqn')}, '[0-9]+(\\.[0-9]+)?') THEN 'seqn_not_numeric'
       WHEN drug_names IS NULL THEN 'drug_names_null'
       WHEN len(list_filter(string_split(drug_names, ';'), lambda t: {trim_spaces('t')} <> '')) = 0
         THEN 'drug_names_empty' END AS reason
FROM medications
"""


def orphan_medications(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Medication rows matching no demographic row by numeric seqn (non-numeric ids included).

    Rows without a numeric id never reach the anti-join shuffle, so a flood of unreadable
    ids cannot pile up on one reducer.
    """
    keyed = medications.withColumn("_key", numeric_seqn("seqn"))
    unreadable = keyed.where(F.col("_key").isNull())
    known = demographic.select(F.col("seqn").alias("_key"))
    unmatched = keyed.where(F.col("_key").isNotNull()).join(known, "_key", "left_anti")
    return unreadable.select(*MEDICATION_COLUMNS).unionByName(unmatched.select(*MEDICATION_COLUMNS))


ORPHAN_MEDICATIONS_SQL = f"""
SELECT seqn, medicine_count, drug_names FROM medications m
WHERE NOT EXISTS (SELECT 1 FROM demographic d WHERE d.seqn = {numeric_key('m.seqn')})
"""


def seqn_match_report(medications: DataFrame, demographic: DataFrame) -> DataFrame:
    """Medication rows by how their seqn links to demographic: exact text, numeric only, or none.

    A plain-decimal text id is the integer it spells, so one lookup per row decides both
    kinds; rows without any integer reading are counted as ``none`` without a join.
    """
    keyed = medications.select(plain_seqn("seqn").alias("_plain"), numeric_seqn("seqn").alias("_num"))
    keyed = keyed.withColumn("_key", F.coalesce("_plain", "_num"))
    known = demographic.select(F.col("seqn").alias("_key")).distinct()
    found = keyed.where(F.col("_key").isNotNull()).join(known.withColumn("_found", F.lit(True)), "_key", "left")
    kind = (F.when(F.col("_found").isNull(), F.lit("none"))
            .when(F.col("_plain").isNotNull(), F.lit("exact")).otherwise(F.lit("numeric")))
    counted = found.select(kind.alias("kind")).unionByName(
        keyed.where(F.col("_key").isNull()).select(F.lit("none").alias("kind")))
    totals = counted.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
    kinds = totals.sparkSession.createDataFrame([(k,) for k in MATCH_KINDS], "kind string")
    return (kinds.join(F.broadcast(totals), "kind", "left")
            .select("kind", F.coalesce("rows", F.lit(0)).alias("rows")))


SEQN_MATCH_REPORT_SQL = f"""
WITH k AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM demographic d WHERE CAST(d.seqn AS VARCHAR) = m.seqn) THEN 'exact'
                       WHEN EXISTS (SELECT 1 FROM demographic d WHERE d.seqn = {numeric_key('m.seqn')}) THEN 'numeric'
                       ELSE 'none' END AS kind FROM medications m),
kinds AS (SELECT * FROM (VALUES ('exact'), ('numeric'), ('none')) t(kind))
SELECT kinds.kind, count(k.kind) AS rows FROM kinds LEFT JOIN k ON kinds.kind = k.kind GROUP BY kinds.kind
"""

# ---------------------------------------------------------------- job functions


def run_medicine_count_mismatch(spark, tables_dir):
    return medicine_count_mismatch(load_table(spark, tables_dir, "medications"))


def run_quarantine_medications(spark, tables_dir, out: str | None = None):
    """Split medications into a clean table and a quarantine table under the new folder ``out``."""
    return quarantine_medications(spark, load_table(spark, tables_dir, "medications"),
                                  out or run_folder(spark, "quarantine_medications"))


def run_orphan_medications(spark, tables_dir):
    return orphan_medications(load_table(spark, tables_dir, "medications"),
                              load_table(spark, tables_dir, "demographic"))


def run_seqn_match_report(spark, tables_dir):
    return seqn_match_report(load_table(spark, tables_dir, "medications"),
                             load_table(spark, tables_dir, "demographic"))
