"""Running tables over the feed stream, and jobs that run them to the end of the files present.

Every job takes the folder the files arrive in and a work folder holding its checkpoint and
output. Run again with the same work folder, it resumes from the checkpoint: files already
processed are not read again and no row is counted twice. The returned DataFrame is the
table as of the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from vitalstat.functions.labels import zero_filled
from vitalstat.operators.bands import join_bands
from vitalstat.operators.crosstab import crosstab_counts
from vitalstat.operators.sql import sql_over
from vitalstat.schemas import DEMOGRAPHIC_FEED, LOCATIONS
from vitalstat.sources.tables import path_exists
from vitalstat.streaming.sinks import SnapshotSink, read_latest_snapshot
from vitalstat.streaming.sources import read_feed_stream, stamp_ingest

FEED_COLUMNS = [f.name for f in DEMOGRAPHIC_FEED.fields]

# ---------------------------------------------------------------- running tables


AGE_BY_LOCATION_QUERY = "SELECT age, " + ", ".join(
    f"count_if(location = {v}) AS location_{v}" for v in LOCATIONS) + " FROM {feed} GROUP BY age"


def age_by_location(feed: DataFrame) -> DataFrame:
    """Rows per exact age (NULL its own row), one zero-filled column per location 1-5.

    Written as SQL over the stamped stream; the statement is planned like the DataFrame
    cross-tab, with partial counts before the state shuffle.
    """
    stamped = stamp_ingest(feed.select("seqn", "location", "age"))
    return sql_over(feed.sparkSession, AGE_BY_LOCATION_QUERY, feed=stamped)


def age_band_by_location(feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows per age band, one zero-filled column per location 1-5 (bands joined by broadcast)."""
    banded = join_bands(feed.select("location", "age"), bands, "age")
    return crosstab_counts(banded, ["age_range"], "location", LOCATIONS)


def insurance_by_location(feed: DataFrame) -> DataFrame:
    """Rows and mean insurance (NULL and NaN as 0) per location."""
    return feed.groupBy("location").agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg(zero_filled("insurance_amount")).alias("avg_insurance"))


def crowded_groups(feed: DataFrame, min_members: int = 20) -> DataFrame:
    """(age, location) groups that have received more than ``min_members`` rows."""
    counts = feed.groupBy("age", "location").agg(F.count(F.lit(1)).alias("members"))
    return counts.where(F.col("members") > min_members)


def arrivals_per_file(feed: DataFrame) -> DataFrame:
    """Rows received per uploaded file and its latest arrival time."""
    return feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                           F.max("received_at").alias("last_received"))


def arrivals_by_day(feed: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Rows per UTC day of arrival and location; a day is final once the watermark passes it."""
    windowed = (feed.withWatermark("received_at", delay)
                .groupBy(F.window("received_at", "1 day"), "location").agg(F.count(F.lit(1)).alias("rows")))
    return windowed.select(F.col("window.start").alias("day_start"), "location", "rows")


def interviews_by_day(feed: DataFrame, delay: str = "7 days") -> DataFrame:
    """Interviews per UTC day of ``interviewed_at``; rows older than the watermark are dropped."""
    known = feed.where(F.col("interviewed_at").isNotNull())
    windowed = (known.withWatermark("interviewed_at", delay)
                .groupBy(F.window("interviewed_at", "1 day")).agg(F.count(F.lit(1)).alias("interviews")))
    return windowed.select(F.col("window.start").alias("day_start"), "interviews")


def _by_arrival(feed: DataFrame, pick) -> DataFrame:
    rest = [c for c in FEED_COLUMNS if c not in ("seqn", "received_at", "source_file")]
    chosen = feed.groupBy("seqn").agg(pick(F.struct("received_at", "source_file", *rest)).alias("_r"))
    return chosen.select(*[F.col("seqn") if c == "seqn" else F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS])


def latest_rows(feed: DataFrame) -> DataFrame:
    """Per seqn, the latest arrival (received_at, then source_file); in a running table."""
    return _by_arrival(feed, F.max)


def first_rows(feed: DataFrame) -> DataFrame:
    """Per seqn, the first arrival (received_at, then source_file); in a running table."""
    return _by_arrival(feed, F.min)

# ---------------------------------------------------------------- runners


def run_until_caught_up(result: DataFrame, checkpoint: str, mode: str, sink=None, path: str | None = None,
                        timeout: float | None = None) -> None:
    """Process every file present now, then stop (``availableNow``), checkpointing state and offsets."""
    writer = (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.start()
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout} seconds")
    if query.exception() is not None:
        raise query.exception()


def _snapshot_job(spark: SparkSession, result: DataFrame, work: str) -> DataFrame:
    run_until_caught_up(result, f"{work}/checkpoint", "complete", sink=SnapshotSink(f"{work}/snapshots"))
    return read_latest_snapshot(spark, f"{work}/snapshots", result.schema)


def _closed_and_open(spark: SparkSession, result: DataFrame, work: str, keys: list[str], value: str) -> DataFrame:
    """Windows appended so far, plus the windows still open in the checkpointed state.

    There is no state before the first batch is committed; after that it must be readable.
    """
    out, checkpoint = f"{work}/output", f"{work}/checkpoint"
    run_until_caught_up(result, checkpoint, "append", path=out)
    closed = spark.read.schema(result.schema).parquet(out)
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return closed
    state = spark.read.format("statestore").load(checkpoint)
    key_cols = [F.col("key.window.start").alias("day_start")]
    key_cols += [F.col(f"key.{k}").alias(k) for k in keys if k != "day_start"]
    value_field = state.schema["value"].dataType.fields[0].name
    pending = state.select(*key_cols, F.col(f"value.{value_field}").alias(value))
    return closed.unionByName(pending)


def run_stream_age_by_location(spark: SparkSession, source: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running head count by exact age and location; each batch's full table is written as CSV."""
    return _snapshot_job(spark, age_by_location(read_feed_stream(spark, source, max_files_per_trigger)), work)


def run_stream_age_band_by_location(spark: SparkSession, source: str, work: str, bands: DataFrame,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    feed = read_feed_stream(spark, source, max_files_per_trigger)
    return _snapshot_job(spark, age_band_by_location(feed, bands), work)


def run_stream_insurance_by_location(spark: SparkSession, source: str, work: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    return _snapshot_job(spark, insurance_by_location(read_feed_stream(spark, source, max_files_per_trigger)), work)


def run_stream_crowded_groups(spark: SparkSession, source: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    return _snapshot_job(spark, crowded_groups(read_feed_stream(spark, source, max_files_per_trigger)), work)


def run_stream_arrivals_per_file(spark: SparkSession, source: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return _snapshot_job(spark, arrivals_per_file(read_feed_stream(spark, source, max_files_per_trigger)), work)


def run_stream_arrivals_by_day(spark: SparkSession, source: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    result = arrivals_by_day(read_feed_stream(spark, source, max_files_per_trigger))
    return _closed_and_open(spark, result, work, ["day_start", "location"], "rows")


def run_stream_interviews_by_day(spark: SparkSession, source: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    result = interviews_by_day(read_feed_stream(spark, source, max_files_per_trigger))
    return _closed_and_open(spark, result, work, ["day_start"], "interviews")


def run_stream_latest_respondent_table(spark: SparkSession, source: str, work: str,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current respondent table: the state holds the newest row of each, every batch writes them all."""
    return _snapshot_job(spark, latest_rows(read_feed_stream(spark, source, max_files_per_trigger)), work)


def run_stream_new_respondents_by_location(spark: SparkSession, source: str, work: str,
                                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Respondents per location, each counted once by its first arrival.

    The streaming state remembers every seqn's first row across batches and restarts; the
    newest table of first rows is counted per location.
    """
    firsts = _snapshot_job(spark, first_rows(read_feed_stream(spark, source, max_files_per_trigger)), work)
    return firsts.groupBy("location").agg(F.count(F.lit(1)).alias("respondents"))
