import contextlib
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalstat.operators import crosstab_counts, join_bands, pivot_observed, running_mean, top_k_per_group
from vitalstat.operators.windows import with_ranges
from vitalstat.plans import exports
from vitalstat.sources.tables import load_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_band_join_equals_plain_range_join(spark, tables, scale):
    demo = load_table(spark, tables[scale], "demographic").select("seqn", "age")
    bands = load_table(spark, tables[scale], "age_ranges")
    plain = demo.join(bands, F.col("age").between(F.col("min_age"), F.col("max_age")))
    got = join_bands(demo, bands, "age")
    assert got.columns == ["seqn", "age", "age_range"]
    assert _rows(got) == _rows(plain.select("seqn", "age", "age_range"))


def test_band_join_repeats_rows_in_overlapping_bands(spark):
    # made-up overlapping bands
    bands = spark.createDataFrame([("a", 0, 10), ("b", 5, 20), ("c", 30, 40)], "age_range string, min_age int, max_age int")
    people = spark.createDataFrame([(1, 7), (2, 25), (3, None), (4, 40)], "seqn int, age int")
    assert _rows(join_bands(people, bands, "age").select("seqn", "age_range")) == [(1, "a"), (1, "b"), (4, "c")]


def test_pivot_observed_names_null(spark):
    long = spark.createDataFrame([("x", None, 2), ("x", 1, 3), ("y", 7, 1)], "k string, location int, n long")
    wide = pivot_observed(long, ["k"], "location", "n")
    assert wide.columns == ["k", "location_null", "location_1", "location_7"]
    assert _rows(wide) == [("x", 2, 3, None), ("y", None, None, 1)]


def test_crosstab_counts_keep_rows_of_other_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 9), ("b", None)], "k string, location int")
    got = _rows(crosstab_counts(df, ["k"], "location", (1, 2)))
    assert got == [("a", 1, 0), ("b", 0, 0)]


def test_top_k_per_group_numbers_positions(spark):
    df = spark.createDataFrame([("g", i) for i in range(30)] + [("h", 1)], "g string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r["g"], r["position"], r["v"]) for r in got) == [("g", 1, 29), ("g", 2, 28), ("g", 3, 27), ("h", 1, 1)]


def test_read_null_location_folder(spark, tables):
    demo = load_table(spark, tables["odd"], "demographic")
    out = os.path.join(tempfile.mkdtemp(prefix="vitalstat-export-"), "export")
    exports.export_by_location(spark, demo, out)
    from vitalstat.schemas import DEMOGRAPHIC
    from vitalstat.sources.files import read_json_partition
    nulls = read_json_partition(spark, out, DEMOGRAPHIC, "location", None, all_values=False)
    want = demo.where(F.col("location").isNull())
    assert nulls.count() == want.count() > 0
    assert nulls.exceptAll(want).count() == 0


def _by_plain_window(df, partition, order, value, preceding):
    w = Window.partitionBy(partition).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding if preceding is None else -preceding, 0)
    return df.withColumn("m", F.avg(value).over(frame))


def _same_means(got, want):
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    got, want = (sorted(map(tuple, df.collect()), key=key) for df in (got, want))
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    assert [g[-1] for g in got] == [w[-1] and pytest.approx(w[-1], rel=1e-9) for w in want]


@pytest.mark.parametrize("preceding", [2, None])
@pytest.mark.parametrize("ranges", [1, 40, None])
def test_running_mean_with_null_order_keys_equals_plain_window(spark, preceding, ranges):
    # made-up rows: NULL partition and NULL order keys, repeated keys, one-row ranges
    rows = [(None if i % 7 == 0 else i % 3, None if i % 5 == 0 else i // 2, float(i % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "loc int, k long, v double")
    _same_means(running_mean(df, "loc", ["k", "v"], "v", "m", preceding, ranges),
                _by_plain_window(df, "loc", ["k", "v"], "v", preceding))


def _hot_rows(spark):
    # made-up rows: seqn 500 holds a third of all rows, with repeated and NULL amounts, and one
    # seqn is far from all others
    rows = [(9 * 10**18, 1, 1.0)]
    for i in range(600):
        seqn = 500 if i % 3 == 0 else i
        amount = None if i % 17 == 0 else float((i * 37) % 101) - 20.0
        rows.append((seqn, None if i % 11 == 0 else 1 + i % 2, amount))
    return spark.createDataFrame(rows, "seqn long, loc int, v double")


@pytest.mark.parametrize("preceding", [3, 2, None])
def test_running_mean_splits_a_hot_id_and_equals_plain_window(spark, preceding):
    df = _hot_rows(spark)
    _same_means(running_mean(df, "loc", ["seqn", "v"], "v", "m", preceding, 30),
                _by_plain_window(df, "loc", ["seqn", "v"], "v", preceding))


def test_hot_and_outlying_ids_do_not_unbalance_ranges(spark):
    rows = with_ranges(_hot_rows(spark), ["loc", "seqn", "v"], 20).cache()
    assert max(r["count"] for r in rows.groupBy("_range").count().collect()) < 4 * 601 / 20
    assert rows.where("seqn = 500").select("_range").distinct().count() > 4


def test_read_location_without_rows(spark):
    # made-up respondents, none of them in location 3
    from vitalstat.schemas import DEMOGRAPHIC
    rows = spark.createDataFrame([(1, 2, 1, 3, 5.0, 40)], DEMOGRAPHIC)
    out = os.path.join(tempfile.mkdtemp(prefix="vitalstat-export-"), "export")
    exports.export_by_location(spark, rows, out)
    assert exports.read_location_partition(spark, out, 3).count() == 0
    assert exports.read_location_partition(spark, out, 1).count() == 1


def test_text_csv_keeps_line_breaks_and_marker_text(spark):
    # made-up drug lists with characters that CSV treats specially
    from vitalstat.schemas import MEDICATIONS
    from vitalstat.sources.files import write_csv
    texts = ["a\nb", "\\N", "", None, '"x", y\r\n', "%0A", "back\\slash\\", " pad "]
    rows = spark.createDataFrame([(str(i), i, t) for i, t in enumerate(texts)], MEDICATIONS)
    out = os.path.join(tempfile.mkdtemp(prefix="vitalstat-csv-"), "medications")
    write_csv(rows, out, null_value=exports.NULL_MARKER)
    assert _rows(exports.run_ingest_medications_csv(spark, out)) == _rows(rows)


def test_jobs_read_csv_folders_and_bands_by_position(spark, tables):
    from vitalstat.plans import demographics
    from vitalstat.sources.files import write_csv
    folder = tempfile.mkdtemp(prefix="vitalstat-csv-")
    write_csv(load_table(spark, tables["sf0.001"], "demographic"), f"{folder}/demographic.csv")
    write_csv(load_table(spark, tables["sf0.001"], "age_ranges").toDF("ageRange", "min", "max"), f"{folder}/bands")
    got = demographics.run_age_range_by_location(spark, folder, bands_csv=f"{folder}/bands")
    assert _rows(got) == _rows(demographics.run_age_range_by_location(spark, tables["sf0.001"]))


def test_unreadable_snapshot_log_is_an_error(spark):
    from vitalstat.streaming.sinks import SnapshotSink, read_latest_snapshot
    folder = tempfile.mkdtemp(prefix="vitalstat-log-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seqn long, v string")
    assert read_latest_snapshot(spark, folder, rows.schema).count() == 0
    SnapshotSink(folder)(rows, 0)
    assert read_latest_snapshot(spark, folder, rows.schema).count() == 2
    for path in glob.glob(f"{folder}/manifest/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"damaged on purpose")
    with pytest.raises(Exception):
        read_latest_snapshot(spark, folder, rows.schema).collect()
