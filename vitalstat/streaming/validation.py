"""Validation of arriving feed rows: new or changed good records pass once, the rest is set aside.

A row is judged by its values and by the last record accepted for the same respondent, which
streaming state keeps for as long as the stream lives. So a record that is sent again is noticed
however late it comes, also in another batch or after a restart. Judged rows go to one table
first, and from there on to the clean and the quarantine table. Each of the three steps has its
own checkpoint and appends exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitalstat.schemas import DEMOGRAPHIC_FEED, LOCATIONS
from vitalstat.sources.tables import path_exists
from vitalstat.streaming.queries import FEED_COLUMNS, run_until_caught_up
from vitalstat.streaming.sources import read_feed_stream

LOCATION_INVALID, AGE_INVALID, RESENT = "location_invalid", "age_invalid", "resent"
OLDEST = 120
#: Respondents are judged in so many groups, as a call for each one would take most of the time.
#: A checkpoint holds its state by group, so it does not survive a change of this number.
GROUPS = 256
JUDGED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DEMOGRAPHIC_FEED) + ", reason string"
# pandas has one value for NULL and NaN, so the kind of an amount travels beside it.
_KIND = "amount_kind"
_GROUP = "respondents"
_NULL, _NUMBER, _NAN = 0, 1, 2
_VALUES = ["family_members", "location", "income", _KIND, "insurance_amount", "age"]


def invalid_reason() -> Column:
    """Why a row is rejected by its own values, or NULL."""
    placed, aged = F.col("location").isin(list(LOCATIONS)), F.col("age").between(0, OLDEST)
    return (F.when(~F.coalesce(placed, F.lit(False)), LOCATION_INVALID)
            .when(~F.coalesce(aged, F.lit(False)), AGE_INVALID))


def _mark_resent(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give rows that repeat the record accepted last the reason for it; rows of one group of respondents."""
    rows = pd.concat(list(parts), ignore_index=True)
    good = rows.loc[rows["reason"].isna(), ["seqn", "received_at", "source_file", *_VALUES]]
    good = good.assign(**{v: good[v].astype(float).fillna(-np.inf) for v in _VALUES})  # NULL is the lowest value
    good = good.sort_values(list(good.columns), na_position="first")
    ids, records = good["seqn"].fillna(0).to_numpy(np.int64), good[_VALUES].to_numpy(float)
    places = good.index.to_numpy()
    if state.exists:
        known = [np.frombuffer(bytes(part), kind) for part, kind in zip(state.get, (np.int64, float))]
        ids, records = np.concatenate([known[0], ids]), np.concatenate([known[1].reshape(-1, len(_VALUES)), records])
        places = np.concatenate([np.full(len(known[0]), -1), places])
        order = np.argsort(ids, kind="stable")  # what is known of a respondent comes first
        ids, records, places = ids[order], records[order], places[order]
    same = ids[1:] == ids[:-1]
    again = places[1:][same & (records[1:] == records[:-1]).all(axis=1)]
    if len(good):
        last = np.append(~same, True)
        state.update((ids[last].tobytes(), records[last].tobytes()))
    reasons = rows["reason"].to_numpy(dtype=object, copy=True)
    reasons[again] = RESENT
    yield rows.drop(columns=_GROUP).assign(reason=reasons)


def judge_rows(feed: DataFrame) -> DataFrame:
    """Every row of a feed stream with the ``reason`` it is rejected for; NULL if it is accepted.

    A row is ``resent`` if the record accepted last for its respondent has the same values, where
    NULL equals NULL and NaN equals NaN; so a correction is accepted, and a return to older
    values too. Rows must arrive in order of ``received_at``, but may share batches in any way.
    """
    amount = F.col("insurance_amount")
    kind = F.when(amount.isNull(), _NULL).when(F.isnan(amount), _NAN).otherwise(_NUMBER)
    # Rows without an id are a group of their own: beside them, pandas would round large ids.
    group = F.when(F.col("seqn").isNotNull(), F.pmod(F.xxhash64("seqn"), F.lit(GROUPS)))
    rows = feed.select(*FEED_COLUMNS, invalid_reason().alias("reason"), kind.alias(_KIND), group.alias(_GROUP))
    judged = rows.groupBy(_GROUP).applyInPandasWithState(
        _mark_resent, f"{JUDGED}, {_KIND} int", "ids binary, records binary", "append", GroupStateTimeout.NoTimeout)
    restored = F.when(F.col(_KIND) == _NAN, float("nan")).when(F.col(_KIND) == _NUMBER, amount)
    return judged.withColumn("insurance_amount", restored).drop(_KIND)


STREAM_VALIDATED_FEED_SQL = f"""
WITH judged AS (
  SELECT *, CASE WHEN location IS NULL OR location NOT BETWEEN 1 AND 5 THEN '{LOCATION_INVALID}'
                 WHEN age IS NULL OR age NOT BETWEEN 0 AND {OLDEST} THEN '{AGE_INVALID}' END AS invalid,
         row(family_members, location, income, insurance_amount, age) AS record
  FROM demographic_feed),
compared AS (
  SELECT *, record IS NOT DISTINCT FROM lag(record) OVER w AND row_number() OVER w > 1 AS again
  FROM judged WHERE invalid IS NULL
  WINDOW w AS (PARTITION BY seqn ORDER BY received_at, source_file, family_members NULLS FIRST, location,
               income NULLS FIRST, insurance_amount NULLS FIRST, age))
SELECT seqn, source_file, received_at, CASE WHEN again THEN '{RESENT}' END AS reason FROM compared
UNION ALL SELECT seqn, source_file, received_at, invalid FROM judged WHERE invalid IS NOT NULL
"""


def run_stream_validated_feed(spark: SparkSession, source: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge the rows that have arrived; ``work`` holds the tables ``clean`` and ``quarantine``.

    Both have all columns of the feed, and ``quarantine`` the reason. The result names every row
    so far with its reason.
    """
    run_until_caught_up(judge_rows(read_feed_stream(spark, source, max_files_per_trigger)),
                        f"{work}/checkpoint", "append", path=f"{work}/judged")
    accepted = F.col("reason").isNull()
    parts = []
    for name, chosen in (("clean", accepted), ("quarantine", ~accepted)):
        if not path_exists(spark, f"{work}/judged/_spark_metadata/0"):
            return spark.createDataFrame([], JUDGED).select("seqn", "source_file", "received_at", "reason")
        rows = spark.readStream.schema(JUDGED).parquet(f"{work}/judged").where(chosen)
        table = rows.drop("reason") if name == "clean" else rows
        run_until_caught_up(table, f"{work}/checkpoint-{name}", "append", path=f"{work}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{work}/{name}")
        parts.append(written if name == "quarantine" else written.withColumn("reason", F.lit(None).cast("string")))
    return parts[0].unionByName(parts[1]).select("seqn", "source_file", "received_at", "reason")
