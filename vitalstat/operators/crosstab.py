"""Cross-tabulations: fixed category columns and pivots over observed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crosstab_counts(df: DataFrame, keys: Sequence[str], column: str, values: Sequence,
                    prefix: str = "location_", weight: str | None = None) -> DataFrame:
    """One row per key with one count column per fixed value; empty cells are 0.

    Rows whose ``column`` is NULL or outside ``values`` still create their key row. A single
    aggregation with map-side partial counts, so a hot key costs no more than any other.
    """
    def cell(v):
        hit = F.col(column) == F.lit(v)
        if weight is None:
            return F.count_if(hit)
        return F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0)).cast("long")

    return df.groupBy(*keys).agg(*[cell(v).alias(f"{prefix}{v}") for v in values])


def pivot_observed(long_df: DataFrame, keys: Sequence[str], column: str, value: str,
                   prefix: str = "location_") -> DataFrame:
    """Pivot a long table into one column per observed value of ``column``; empty cells are NULL.

    The distinct values are collected to name the columns, so the input should already be aggregated to one row per key and value. Columns are ordered by
    value with NULL first and named ``<prefix><value>`` or ``<prefix>null``.
    """
    found = [r[0] for r in long_df.select(column).distinct().collect()]
    ordered = sorted(found, key=lambda v: (v is not None, v))
    cells = []
    for v in ordered:
        hit = F.col(column).isNull() if v is None else F.col(column) == F.lit(v)
        name = f"{prefix}null" if v is None else f"{prefix}{v}"
        cells.append(F.sum(F.when(hit, F.col(value))).alias(name))
    return long_df.groupBy(*keys).agg(*cells) if cells else long_df.select(*keys).distinct()
