"""Running means over ordered rows within a partition, split into ranges for scale.

A window partitioned by a column with few values (such as ``location``) puts each value's
rows in one task. ``running_mean`` instead sorts the rows into ranges of about equal size by
the partition and all ordering columns, as Spark samples them, and averages inside each range
in parallel. Outlying keys do not widen the ranges, and rows that share an id are split by the
next ordering column. What a range lacks from earlier ones is added afterwards:

* trailing frames (``preceding`` rows): only the first ``preceding`` rows of a range need
  rows from earlier ranges. They are averaged again over the first and last rows of all ranges.
* cumulative frames: a prefix sum over the last row of every range gives each range its offset.

Both take a few rows per range, not per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.sources.tables import cut_lineage


def with_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``_range``, an integer that never decreases along ``order``.

    There are ``ranges`` of them, or as many as Spark makes shuffle partitions. Rows equal in
    all of ``order`` share a range.
    """
    counts = [] if ranges is None else [ranges]
    return df.repartitionByRange(*counts, *order).withColumn("_range", F.spark_partition_id())


def running_mean(df: DataFrame, partition: str, order: Sequence[str], value: str, out: str,
                 preceding: int | None, ranges: int | None = None) -> DataFrame:
    """Mean of ``value`` over the current row and up to ``preceding`` earlier rows.

    Rows are ordered by ``order`` within each ``partition`` value (NULL is its own partition).
    ``preceding=None`` averages from the first row of the partition. The rows are numbered once
    and checkpointed, because ranges would differ if they were sampled again.
    """
    within = Window.partitionBy(partition, "_range").orderBy(*order)
    frame = within.rowsBetween(Window.unboundedPreceding if preceding is None else -preceding, 0)
    everything = Window.partitionBy(partition, "_range")
    numbered = cut_lineage(
        with_ranges(df, [partition, *order], ranges)
        .withColumn("_row", F.row_number().over(within))
        .withColumn("_sum", F.sum(value).over(frame))
        .withColumn("_count", F.count(value).over(frame))
        .withColumn("_rows", F.count(F.lit(1)).over(everything)))
    mean = F.when(F.col("_count") > 0, F.col("_sum") / F.col("_count")).alias(out)

    if preceding is None:
        earlier = Window.partitionBy(partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = numbered.where(F.col("_row") == F.col("_rows")).select(
            F.col(partition).alias("_p"), F.col("_range").alias("_r"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_sum_before"),
            F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_count_before"))
        placed = numbered.join(offsets, F.col(partition).eqNullSafe(F.col("_p")) & (F.col("_range") == F.col("_r")))
        return (placed.withColumn("_sum", F.coalesce("_sum", F.lit(0.0)) + F.col("_sum_before"))
                .withColumn("_count", F.col("_count") + F.col("_count_before"))
                .select(*df.columns, mean))

    settled = numbered.where(F.col("_row") > preceding).select(*df.columns, mean)
    edges = numbered.where((F.col("_row") <= preceding) | (F.col("_row") > F.col("_rows") - preceding))
    across = Window.partitionBy(partition).orderBy("_range", "_row").rowsBetween(-preceding, 0)
    redone = edges.withColumn(out, F.avg(value).over(across)).where(F.col("_row") <= preceding)
    return settled.unionByName(redone.select(*df.columns, out))
