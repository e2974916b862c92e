"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.schemas import DEMOGRAPHIC_FEED


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files (with a header) in ``path`` as a stream, bound to the declared feed schema."""
    reader = (spark.readStream.schema(DEMOGRAPHIC_FEED)
              .option("header", True)
              .option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("nanValue", "NaN"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def stamp_ingest(stream: DataFrame, column: str = "ingested_at", delay: str = "1 minute") -> DataFrame:
    """Stamp rows with the batch's processing time and declare a watermark on it.

    The stamp is not a grouping key, so in complete mode the watermark drops nothing; it
    bounds how long Spark keeps late-data bookkeeping for the stamp column only.
    """
    return stream.withColumn(column, F.current_timestamp()).withWatermark(column, delay)
