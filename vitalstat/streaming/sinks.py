"""The ``foreachBatch`` sink of running tables: full snapshots.

Every write goes to a new folder. A small manifest notes it once it is complete, so readers
find the newest version without listing folders and never see part of one. A batch that Spark
replays after a failure is written and noted again; either copy serves. Nothing is deleted:
folders that are no longer current can be removed while the stream is stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstat.sources.files import TIMESTAMP_MICROS
from vitalstat.sources.tables import path_exists

MANIFEST = "manifest"
MANIFEST_SCHEMA = "batch_id long, path string"


def _new_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:012d}-{uuid.uuid4().hex}"


def _record(spark: SparkSession, folder: str, batch_id: int, path: str) -> None:
    rows = spark.createDataFrame([(batch_id, path)], MANIFEST_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{MANIFEST}")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What has been written to ``folder``; nothing if there is no manifest yet."""
    if not path_exists(spark, f"{folder}/{MANIFEST}"):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


class SnapshotSink:
    """Writes each batch's full result table as CSV with a header."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = _new_path(self.folder, batch_id)
        (batch.write.option("header", True).option("timestampFormat", TIMESTAMP_MICROS)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        _record(batch.sparkSession, self.folder, batch_id, path)


def read_latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot written by a ``SnapshotSink``; empty when there is none yet."""
    path = _manifest(spark, folder).agg(F.max_by("path", "batch_id")).first()[0]
    if path is None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("header", True).option("nanValue", "NaN")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
