"""Top-k selection, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition (``TakeOrderedAndProject``), so no full sort or range shuffle is needed.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``position``.

    Spark limits each group to ``k`` rows on the map side before the shuffle
    (``WindowGroupLimit``), so a group holding most of the rows ships only ``k`` rows per
    input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
