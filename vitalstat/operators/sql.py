"""SQL over DataFrames, batch or streaming, without shared temporary view names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **relations: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to the given DataFrames.

    Each DataFrame is registered under a private name for this statement only, so
    concurrent jobs never see each other's relations. Streaming DataFrames give a streaming
    result.
    """
    return spark.sql(query, **relations)
