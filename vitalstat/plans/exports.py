"""Imports and exports of the survey tables as files.

* CSV imports bind a declared schema by position and keep text byte for byte.
* The demographic export writes JSON lines with one folder per location; reading one
  location back lists and reads only that location's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstat.schemas import DEMOGRAPHIC, MEDICATIONS
from vitalstat.sources.files import (
    read_csv_declared,
    read_csv_inferred,
    read_delimited_fields,
    read_json_partition,
    write_partitioned_json,
    write_table,
)
from vitalstat.sources.tables import bind_by_position, run_folder


def export_by_location(spark: SparkSession, demographic: DataFrame, path: str) -> DataFrame:
    """Write every demographic row as JSON lines under ``location=<value>`` folders and read it back.

    The read-back uses the declared demographic types, so it equals the input as a multiset.
    """
    write_partitioned_json(demographic, path, "location")
    return read_json_partition(spark, path, DEMOGRAPHIC, "location")


def read_location_partition(spark: SparkSession, path: str, location: int) -> DataFrame:
    """Rows of one location from a location-partitioned JSON export (only its folder is read)."""
    return read_json_partition(spark, path, DEMOGRAPHIC, "location", location, all_values=False)


def run_export_by_location(spark: SparkSession, demographic_csv: str, out: str | None = None) -> DataFrame:
    """Export a demographic CSV file (header names, inferred types) as location-partitioned JSON."""
    demographic = bind_by_position(read_csv_inferred(spark, demographic_csv), DEMOGRAPHIC)
    return export_by_location(spark, demographic, out or run_folder(spark, "export_by_location"))


# Marker for NULL in text-preserving CSV files, where an empty quoted field is empty text.
NULL_MARKER = "\\N"


def import_csv(spark: SparkSession, path: str, schema, out: str | None = None,
               null_value: str | None = None) -> DataFrame:
    """Load CSV files with a header into a typed Parquet table using a declared positional schema."""
    target = out or run_folder(spark, "import")
    write_table(read_csv_declared(spark, path, schema, null_value=null_value), target)
    return spark.read.parquet(target)


def run_ingest_demographic_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Demographic CSV (empty field is NULL, ``NaN`` is NaN) into a typed table."""
    return import_csv(spark, path, DEMOGRAPHIC, out)


def run_ingest_medications_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Medications CSV in text-preserving form (``\\N`` is NULL, fields quoted) into a typed table."""
    return import_csv(spark, path, MEDICATIONS, out, null_value=NULL_MARKER)


def run_ingest_questionnaire_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Header-less questionnaire lines: seqn text from field 0 and rooms as an integer from field 1."""
    return read_delimited_fields(spark, path, {"seqn": 0, "rooms": 1}, {"rooms": "int"})
