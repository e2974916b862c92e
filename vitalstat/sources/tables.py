"""Loading the survey tables from a folder, per-run output folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstat import schemas


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the leading columns of ``df`` to ``schema`` by position.

    Names in the source are ignored, extra trailing columns are dropped, missing ones become
    NULL, and values that do not convert become NULL.
    """
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(df.columns):
            src = F.col(f"`{df.columns[i]}`")
            same = df.schema.fields[i].dataType == field.dataType
            cols.append((src if same else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def load_table(spark: SparkSession, tables_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema bound by position.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``, with a header).
    Without it, the CSV file is read if the folder holds one and no Parquet.
    """
    schema = schemas.BY_TABLE[name]
    base = f"{tables_dir.rstrip('/')}/{name}"
    if fmt is None:
        fmt = "csv" if not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv") else "parquet"
    if fmt == "csv":
        from vitalstat.sources.files import read_csv_declared

        return read_csv_declared(spark, f"{base}.csv", schema)
    return bind_by_position(spark.read.format(fmt).load(f"{base}.{fmt}"), schema)


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs under the cluster's shared ``spark.checkpoint.dir``."""
    return f"{_checkpoint_root(spark)}/vitalstat/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (to ``spark.checkpoint.dir``) computed once.

    An eager checkpoint runs the plan to count it and again to write the files; caching the
    rows while they are written makes the second pass read the cache. A lost executor only
    loses cached blocks, which are recomputed.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
