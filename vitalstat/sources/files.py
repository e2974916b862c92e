"""CSV, header-less text and JSON-lines sources and sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in written CSV keep microseconds (Spark's default pattern stops at milliseconds).
TIMESTAMP_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


#: Characters that would break or change a CSV field, and how the text-preserving form writes them.
_ESCAPES = (("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D"))


def _replaced(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Replace texts in all string columns, one pair after the other."""
    def one(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(field.name)

    return df.select(*map(one, df.schema.fields))


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType,
                      header: bool = True, null_value: str | None = None) -> DataFrame:
    """CSV with a declared schema bound by position.

    Header names are ignored, extra fields are dropped, short lines get NULLs and fields that
    do not parse become NULL (PERMISSIVE mode). Spaces around fields are kept. By default an
    empty field is NULL; with ``null_value`` (such as ``\\N``) only that marker is NULL, a
    quoted empty field is an empty string, and what :func:`write_csv` escaped is restored.
    """
    reader = spark.read.schema(schema)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = (reader
          .option("header", header)
          .option("mode", "PERMISSIVE")
          .option("enforceSchema", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("nanValue", "NaN")
          .csv(path))
    return df if null_value is None else _replaced(df, [(new, old) for old, new in reversed(_ESCAPES)])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and types inferred by an extra pass over the data."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_delimited_fields(spark: SparkSession, path: str, fields: dict[str, int],
                          types: dict[str, str] | None = None, sep: str = ",") -> DataFrame:
    """Header-less delimited lines, taking each named field by its 0-based position.

    Lines are split on ``sep`` without quote handling. A missing or empty field is NULL, and
    a field that does not convert to its type is NULL.
    """
    types = types or {}
    parts = F.split(F.col("value"), sep, -1)
    cols = []
    for name, pos in fields.items():
        field = F.get(parts, pos)
        raw = F.when(field != F.lit(""), field)
        cols.append((raw.try_cast(types[name]) if name in types else raw).alias(name))
    return spark.read.text(path).select(*cols)


def write_csv(df: DataFrame, path: str, null_value: str | None = None) -> None:
    """Write CSV with a header to the new folder ``path``; one that exists is an error.

    By default NULL is an empty field. With ``null_value`` NULL is written as that marker and
    every other field is quoted, so empty text and surrounding spaces survive a round trip.
    Line breaks, backslashes and percent signs are then written as ``%0A``, ``%0D``, ``%5C``
    and ``%25``: every row stays on one line, and no text can be mistaken for the marker.
    """
    writer = df.write
    if null_value is not None:
        writer = _replaced(df, _ESCAPES).write.option("nullValue", null_value).option("quoteAll", True)
    (writer.option("header", True)
     .option("timestampFormat", TIMESTAMP_MICROS)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write a typed table as Parquet to the new folder ``path``; one that exists is an error."""
    df.write.parquet(path)


def write_partitioned_json(df: DataFrame, path: str, column: str) -> None:
    """Write JSON lines to the new folder ``path``, with one subfolder per value of ``column``.

    The column is held only in the folder names; NULL goes to Spark's default-partition folder.
    """
    df.write.partitionBy(column).json(path)


def read_json_partition(spark: SparkSession, path: str, schema: T.StructType, column: str,
                        value=None, all_values: bool = True) -> DataFrame:
    """Read a partitioned JSON-lines export with ``schema``.

    With ``all_values=False`` only rows whose partition ``column`` is ``value`` (``None`` for
    NULL) come back; Spark prunes the other folders. There may be no such rows.
    """
    df = spark.read.schema(schema).json(path)
    if not all_values:
        df = df.where(F.col(column).eqNullSafe(F.lit(value)))
    return df.select(*[f.name for f in schema.fields])
