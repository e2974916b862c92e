"""Batch analyses of the demographic feed: per-file arrivals, late interviews and the current
respondent table maintained by merging arrivals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.schemas import DEMOGRAPHIC_FEED
from vitalstat.sources.tables import load_table, run_folder

FEED_COLUMNS = [f.name for f in DEMOGRAPHIC_FEED.fields]

# An interview is late when it arrived more than this many seconds (14 days) after it took place.
LATE_AFTER_SECONDS = 14 * 24 * 3600


def delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("interviewed_at")


def is_late(seconds: int = LATE_AFTER_SECONDS) -> Column:
    """True when the row arrived more than ``seconds`` after its interview; NULL interview is not late."""
    return F.col("interviewed_at").isNotNull() & (delay_micros() > F.lit(seconds * 1_000_000))


def feed_arrivals_per_file(feed: DataFrame) -> DataFrame:
    """Rows, distinct respondents, arrival span and late rows of every uploaded file."""
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seqn").alias("respondents"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.count_if(is_late()).alias("late_rows"))


FEED_ARRIVALS_PER_FILE_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT seqn) AS respondents,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE interviewed_at IS NOT NULL
                        AND epoch_us(received_at) - epoch_us(interviewed_at) > 1209600000000) AS late_rows
FROM demographic_feed GROUP BY source_file
"""


def late_interviews(feed: DataFrame, seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Every row that arrived more than ``seconds`` after its interview, with the delay in days."""
    return feed.where(is_late(seconds)).select(
        "seqn", "source_file", "interviewed_at", "received_at",
        (delay_micros() / F.lit(86_400_000_000.0)).alias("delay_days"))


LATE_INTERVIEWS_SQL = """
SELECT seqn, source_file, interviewed_at, received_at,
       (epoch_us(received_at) - epoch_us(interviewed_at)) / 86400000000.0 AS delay_days
FROM demographic_feed
WHERE interviewed_at IS NOT NULL AND epoch_us(received_at) - epoch_us(interviewed_at) > 1209600000000
"""


RECORD_COLUMNS = ["seqn", "family_members", "location", "income", "insurance_amount", "age", "interviewed_at"]


def feed_resent_records(feed: DataFrame) -> DataFrame:
    """Records that arrived more than once: same respondent, values and interview time.

    One row per resent record with its number of copies, the files that carried them and
    the first and last arrival.
    """
    return (feed.groupBy(*RECORD_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .where(F.col("copies") > 1))


FEED_RESENT_RECORDS_SQL = f"""
SELECT {", ".join(RECORD_COLUMNS)}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM demographic_feed GROUP BY ALL HAVING count(*) > 1
"""


def latest_per_respondent(rows: DataFrame) -> DataFrame:
    """One row per seqn: the latest arrival (received_at, then source_file).

    Rows still tied are ordered by their remaining columns, so the pick is deterministic.
    ``max`` over a struct is associative and commutative and is computed map-side before
    the shuffle, so merging batches in any split gives the same table and a respondent
    sent many times costs one row per partition.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("seqn", "received_at", "source_file")]
    latest = rows.groupBy("seqn").agg(F.max(F.struct("received_at", "source_file", *rest)).alias("_l"))
    return latest.select(*[F.col("seqn") if c == "seqn" else F.col(f"_l.{c}").alias(c) for c in FEED_COLUMNS])


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current`` by seqn, the newer arrival replacing the older."""
    rows = batch.select(*FEED_COLUMNS)
    return latest_per_respondent(rows if current is None else current.select(*FEED_COLUMNS).unionByName(rows))


FEED_LATEST_PER_RESPONDENT_SQL = """
SELECT seqn, family_members, location, income, insurance_amount, age, source_file, interviewed_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY seqn ORDER BY received_at DESC, source_file DESC) AS rn
      FROM demographic_feed) WHERE rn = 1
"""


def upsert_batches(spark: SparkSession, batches: Iterable[DataFrame], folder: str) -> DataFrame:
    """Merge each batch into the stored table in turn, each time into a new folder under ``folder``.

    A merge starts from stored files, so a lost executor repeats at most one.
    """
    current = None
    for i, batch in enumerate(batches):
        path = f"{folder}/version-{i:06d}"
        merge_latest(current, batch).write.parquet(path)
        current = spark.read.schema(DEMOGRAPHIC_FEED).parquet(path)
    return spark.createDataFrame([], DEMOGRAPHIC_FEED) if current is None else current


def arrival_months(feed: DataFrame) -> list[DataFrame]:
    """The feed split into calendar months of arrival, oldest first; rows without a time come first.

    Months are ranges of ``received_at``, which Spark checks in the scan.
    """
    at = F.col("received_at")
    start = F.date_trunc("month", at)
    months = feed.select(start.alias("start"), (start + F.expr("INTERVAL 1 MONTH")).alias("end")).distinct().collect()
    known = sorted((m["start"], m["end"]) for m in months if m["start"] is not None)
    undated = [feed.where(at.isNull())] if len(known) < len(months) else []
    return undated + [feed.where((at >= F.lit(start)) & (at < F.lit(end))) for start, end in known]

# ---------------------------------------------------------------- job functions


def run_feed_arrivals_per_file(spark, tables_dir):
    return feed_arrivals_per_file(load_table(spark, tables_dir, "demographic_feed"))


def run_feed_resent_records(spark, tables_dir):
    return feed_resent_records(load_table(spark, tables_dir, "demographic_feed"))


def run_late_interviews(spark, tables_dir):
    return late_interviews(load_table(spark, tables_dir, "demographic_feed"))


def run_feed_latest_per_respondent(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the current respondent table by merging the feed month by month of arrival."""
    feed = load_table(spark, tables_dir, "demographic_feed")
    return upsert_batches(spark, arrival_months(feed), out or run_folder(spark, "feed_latest_per_respondent"))
