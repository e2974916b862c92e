"""Streaming jobs over made-up feed files: final tables equal the batch answer, and a restart
from the checkpoint counts nothing twice."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitalstat.plans import feed as batch_feed
from vitalstat.schemas import DEMOGRAPHIC_FEED
from vitalstat.sources.files import TIMESTAMP_MICROS
from vitalstat.streaming import queries as sq
from vitalstat.streaming import validation

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _rows(specs, start):
    # made-up feed rows: (seqn, age, location) arriving an hour apart from ``start``
    out = []
    for i, (seqn, age, loc) in enumerate(specs):
        t = T0 + dt.timedelta(hours=start + i)
        out.append((seqn, 2, loc, 5, 10.0 * seqn, age, f"upload-{start + i // 2:03d}.csv",
                    t - dt.timedelta(days=1), t))
    return out


def _drop(spark, source, rows):
    df = spark.createDataFrame(rows, DEMOGRAPHIC_FEED).coalesce(1)
    df.write.mode("append").option("header", True).option("timestampFormat", TIMESTAMP_MICROS).csv(source)


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="vitalstat-stream-")
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    return source, os.path.join(base, "work")


def test_age_by_location_restart_counts_nothing_twice(spark, folders):
    source, work = folders
    _drop(spark, source, _rows([(1, 1, 1), (2, 1, 2), (3, None, 1)], 0))
    _drop(spark, source, _rows([(4, 1, 1), (5, 2, 9)], 10))
    first = {r["age"]: r["location_1"] for r in sq.run_stream_age_by_location(spark, source, work, 1).collect()}
    assert first == {1: 2, 2: 0, None: 1}
    _drop(spark, source, _rows([(6, 1, 1)], 20))
    again = {r["age"]: r["location_1"] for r in sq.run_stream_age_by_location(spark, source, work, 1).collect()}
    assert again == {1: 3, 2: 0, None: 1}
    no_new = {r["age"]: r["location_1"] for r in sq.run_stream_age_by_location(spark, source, work, 1).collect()}
    assert no_new == again


def test_latest_and_first_rows_survive_batches(spark, folders):
    source, work = folders
    early = _rows([(1, 30, 1), (2, 40, 2)], 0)
    late = _rows([(1, 31, 3), (2, 41, 2), (3, 50, 4)], 5)
    _drop(spark, source, early)
    sq.run_stream_latest_respondent_table(spark, source, work + "/latest", 1)
    sq.run_stream_new_respondents_by_location(spark, source, work + "/first", 1)
    _drop(spark, source, late)
    latest = sq.run_stream_latest_respondent_table(spark, source, work + "/latest", 1)
    everything = spark.createDataFrame(early + late, DEMOGRAPHIC_FEED)
    want = batch_feed.latest_per_respondent(everything)
    assert latest.exceptAll(want).count() == 0 and want.exceptAll(latest).count() == 0
    firsts = sq.run_stream_new_respondents_by_location(spark, source, work + "/first", 1)
    assert {r["location"]: r["respondents"] for r in firsts.collect()} == {1: 1, 2: 1, 4: 1}


def test_arrivals_by_day_includes_the_open_day(spark, folders):
    source, work = folders
    rows = _rows([(i, 20, 1 + i % 2) for i in range(30)], 0)
    _drop(spark, source, rows[:15])
    _drop(spark, source, rows[15:])
    got = sq.run_stream_arrivals_by_day(spark, source, work, 1)
    want = (spark.createDataFrame(rows, DEMOGRAPHIC_FEED)
            .groupBy(F.date_trunc("day", "received_at").alias("day_start"), "location").count()
            .withColumnRenamed("count", "rows"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


# Made-up records of three respondents: (seqn, location, age, insurance amount) in order of arrival.
NAN = float("nan")
RECORDS = [(1, 1, 30, 5.0), (1, 1, 30, 5.0), (2, 2, 40, None), (2, 9, 40, None), (2, 2, 40, None), (1, 1, 31, 5.0),
           (3, 3, 20, NAN), (3, 3, 20, None), (3, 3, 20, None), (3, 3, 20, NAN), (1, 1, 30, 5.0), (2, 2, None, 1.0),
           (2, None, 999, 1.0), (3, 3, 20, NAN), (2, 2, 40, None), (1, 1, 30, 5.0)]
REASONS = [None, "resent", None, "location_invalid", "resent", None, None, None, "resent", None, None, "age_invalid",
           "location_invalid", "resent", "resent", "resent"]


@pytest.mark.parametrize("batches", [[16], [1] * 16, [3, 5, 8]])
def test_rows_are_judged_by_the_last_accepted_one(spark, folders, batches):
    source, work = folders
    rows = [(s, 2, loc, None, amount, age, f"upload-{i}.csv", None, T0 + dt.timedelta(days=9 * i))
            for i, (s, loc, age, amount) in enumerate(RECORDS)]
    restarts = len(batches) == 3
    for size in batches:
        _drop(spark, source, rows[:size])
        rows = rows[size:]
        if restarts:
            validation.run_stream_validated_feed(spark, source, work)
    result = validation.run_stream_validated_feed(spark, source, work, max_files_per_trigger=1)
    found = sorted((r["received_at"], r["reason"]) for r in result.collect())
    assert [reason for _, reason in found] == REASONS
    clean, quarantine = (spark.read.parquet(f"{work}/{t}") for t in ("clean", "quarantine"))
    assert clean.columns == DEMOGRAPHIC_FEED.names and quarantine.columns == [*DEMOGRAPHIC_FEED.names, "reason"]
    amounts = [r["insurance_amount"] for r in clean.where("seqn = 3").orderBy("received_at").collect()]
    assert str(amounts) == "[nan, None, nan]"


def test_an_empty_feed_has_nothing_to_judge(spark, folders):
    source, work = folders
    assert validation.run_stream_validated_feed(spark, source, work).collect() == []


def test_respondents_are_judged_together(spark, folders, monkeypatch):
    """A call for each respondent took hours on large feeds; large ids and rows without one stay apart."""
    source, work = folders
    monkeypatch.setattr(validation, "GROUPS", 2)
    ids = [2**60 + i for i in range(300)] + [None]

    def deliver(day: int, age: int) -> None:
        _drop(spark, source, [(s, 2, 1, None, 5.0, age, "a.csv", None, T0 + dt.timedelta(days=day)) for s in ids])

    calls = spark.sparkContext.accumulator(0)
    judge = validation._mark_resent

    def counted(key, parts, state):
        calls.add(1)
        yield from judge(key, parts, state)

    monkeypatch.setattr(validation, "_mark_resent", counted)
    deliver(0, 30)
    validation.run_stream_validated_feed(spark, source, work)
    assert calls.value == 3
    deliver(1, 30)
    deliver(2, 31)
    result = validation.run_stream_validated_feed(spark, source, work).collect()
    days = {(r["seqn"], (r["received_at"] - T0).days): r["reason"] for r in result}
    assert days == {(s, day): "resent" if day == 1 else None for s in ids for day in range(3)}
