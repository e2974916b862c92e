"""Readers and writers for the survey tables: Parquet, CSV (declared or inferred schema),
header-less delimited lines, and location-partitioned JSON lines."""

from vitalstat.sources.files import (
    read_csv_declared,
    read_csv_inferred,
    read_delimited_fields,
    read_json_partition,
    write_csv,
    write_partitioned_json,
    write_table,
)
from vitalstat.sources.tables import bind_by_position, load_table, run_folder

__all__ = [
    "bind_by_position",
    "load_table",
    "read_csv_declared",
    "read_csv_inferred",
    "read_delimited_fields",
    "read_json_partition",
    "run_folder",
    "write_csv",
    "write_partitioned_json",
    "write_table",
]
