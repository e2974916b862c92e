"""Range join of a value into closed intervals (age bands)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_bands(df: DataFrame, bands: DataFrame, value: str, *, lo: str = "min_age",
               hi: str = "max_age") -> DataFrame:
    """Pair each row with every band where ``lo <= value <= hi`` (inner join).

    NULL values and values in no band drop out; overlapping bands repeat a row. Only the
    distinct values meet the bands in a range join; the rows then join on the value itself. A
    stream has no distinct values to start from, so its rows meet the bands directly.
    """
    in_band = (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    if df.isStreaming:
        return df.join(bands, in_band).drop(lo, hi)
    placed = df.select(value).distinct().join(bands, in_band).drop(lo, hi)
    return df.join(placed, value).select(*df.columns, *(c for c in placed.columns if c != value))
