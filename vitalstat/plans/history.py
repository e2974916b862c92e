"""What was known of each respondent at what time, from the rows of the feed.

Rows are ordered by arrival; equal times are ordered by file and then by the survey values. Two
records are the same if all their survey values are, where NULL equals NULL and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.plans.feed import arrival_months
from vitalstat.sources.tables import load_table, run_folder

VALUES = ("family_members", "location", "income", "insurance_amount", "age")
VERSIONS = ("seqn long, version int, family_members int, location int, income int, insurance_amount double, age int, "
            "valid_from timestamp, valid_to timestamp")


def merge_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The versions that are current before a batch of feed rows, closed where it replaces them, and its own.

    A version starts at each row whose survey values differ from those of the row before. ``batch``
    must not hold rows that arrived earlier than the current versions started.
    """
    rows = batch.select("seqn", F.lit(None).cast("int").alias("version"), *VALUES,
                        F.col("received_at").alias("valid_from"), "source_file")
    if current is not None:
        known = current.select("seqn", "version", *VALUES, "valid_from", F.lit(None).cast("string").alias("source_file"))
        rows = known.unionByName(rows)
    in_order = Window.partitionBy("seqn").orderBy(F.col("version").isNull(), "valid_from", "source_file", *VALUES)
    before = F.lag(F.struct(*VALUES)).over(in_order)
    starts = rows.withColumn("starts", before.isNull() | ~F.struct(*VALUES).eqNullSafe(before)).where("starts")
    first = F.coalesce(F.first("version").over(in_order), F.lit(1))
    return starts.select("seqn", (first + F.row_number().over(in_order) - 1).cast("int").alias("version"), *VALUES,
                         "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def merge_history(spark: SparkSession, batches: Iterable[DataFrame], folder: str) -> DataFrame:
    """Merge batches, oldest first, into a history kept under the new ``folder``.

    Closed versions never change again, so a merge reads the current ones only. It writes them and
    what it has closed; the history is all that was ever closed and the last current versions.
    """
    closed, current = [], None
    for i, batch in enumerate(batches):
        path = f"{folder}/merge-{i:06d}"
        merged = merge_versions(current, batch).withColumn("is_current", F.col("valid_to").isNull())
        merged.write.partitionBy("is_current").parquet(path)
        written = spark.read.schema(f"{VERSIONS}, is_current boolean").parquet(path)
        closed.append(written.where(~F.col("is_current")).drop("is_current"))
        current = written.where("is_current").drop("is_current")
    return reduce(DataFrame.unionByName, closed, current) if closed else spark.createDataFrame([], VERSIONS)


def respondent_history(feed: DataFrame) -> DataFrame:
    """Every version of each respondent's record with the time span in which it was the current one."""
    return merge_versions(None, feed)


RESPONDENT_HISTORY_SQL = f"""
WITH compared AS (
  SELECT *, row({', '.join(VALUES)}) IS DISTINCT FROM lag(row({', '.join(VALUES)})) OVER w
            OR row_number() OVER w = 1 AS starts
  FROM demographic_feed
  WINDOW w AS (PARTITION BY seqn ORDER BY received_at, source_file, {', '.join(f'{v} NULLS FIRST' for v in VALUES)})),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to FROM compared WHERE starts
  WINDOW w AS (PARTITION BY seqn ORDER BY received_at, source_file, {', '.join(f'{v} NULLS FIRST' for v in VALUES)}))
SELECT seqn, version, {', '.join(VALUES)}, received_at AS valid_from, valid_to FROM versions
"""


def record_at_interview(feed: DataFrame) -> DataFrame:
    """For each row with an interview: the record that was on file by then, and if the interview changed it.

    Interviews and arrivals of a respondent are put into one order of time, in which each interview
    looks back at the last arrival. Nothing is paired, however many rows a respondent has.
    """
    record = F.struct(F.col("received_at").alias("filed_at"), *VALUES)
    nothing = F.lit(None).cast("struct<" + ", ".join(
        f"{f.name}: {f.dataType.simpleString()}" for f in feed.select(record.alias("r")).schema["r"].dataType) + ">")
    own = F.struct("source_file", "interviewed_at", "received_at", F.struct(*VALUES).alias("values"))
    arrivals = feed.select("seqn", F.col("received_at").alias("at"), F.lit(1).alias("arrives"), "source_file",
                           record.alias("record"), F.when(F.lit(False), own).alias("own"))
    interviews = feed.where(F.col("interviewed_at").isNotNull()).select(
        "seqn", F.col("interviewed_at").alias("at"), F.lit(0).alias("arrives"), "source_file",
        nothing.alias("record"), own.alias("own"))
    # At the same moment an interview comes first: only earlier arrivals were on file.
    so_far = (Window.partitionBy("seqn").orderBy("at", "arrives", "source_file", "record")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filed = arrivals.unionByName(interviews).withColumn("record", F.last("record", ignorenulls=True).over(so_far))

    def was(name: str) -> Column:
        return F.col(f"record.{name}").alias(name)

    known = F.struct(*map(was, VALUES))
    changed = F.when(F.col("record").isNotNull(), ~known.eqNullSafe(F.col("own.values")))
    return filed.where("arrives = 0").select("seqn", "own.source_file", "own.interviewed_at", "own.received_at",
                                             was("filed_at"), *map(was, VALUES), changed.alias("changed"))


RECORD_AT_INTERVIEW_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM demographic_feed),
paired AS (
  SELECT i.id, i.seqn, i.source_file, i.interviewed_at, i.received_at, r.received_at AS filed_at,
         {', '.join(f'r.{v}' for v in VALUES)},
         CASE WHEN r.seqn IS NOT NULL THEN {' OR '.join(f'i.{v} IS DISTINCT FROM r.{v}' for v in VALUES)} END AS changed,
         row_number() OVER (PARTITION BY i.id ORDER BY r.received_at DESC NULLS LAST, r.source_file DESC,
                            {', '.join(f'r.{v} DESC NULLS LAST' for v in VALUES)}) AS place
  FROM numbered i LEFT JOIN demographic_feed r ON r.seqn = i.seqn AND r.received_at < i.interviewed_at
  WHERE i.interviewed_at IS NOT NULL)
SELECT * EXCLUDE (id, place) FROM paired WHERE place = 1
"""


def run_respondent_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the history by merging the feed month by month of arrival."""
    feed = load_table(spark, tables_dir, "demographic_feed")
    return merge_history(spark, arrival_months(feed), out or run_folder(spark, "respondent_history"))


def run_record_at_interview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_at_interview(load_table(spark, tables_dir, "demographic_feed"))
