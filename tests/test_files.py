import contextlib
import io
import os
import re
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_matches
from vitalstat.plans import exports
from vitalstat.schemas import DEMOGRAPHIC, MEDICATIONS
from vitalstat.sources import read_csv_declared, read_delimited_fields, write_csv
from vitalstat.sources.tables import load_table


def _tmp():
    return tempfile.mkdtemp(prefix="vitalstat-files-")


def test_export_by_location_round_trip_and_folders(spark, tables):
    demo = load_table(spark, tables["odd"], "demographic")
    out = os.path.join(_tmp(), "export")
    back = exports.export_by_location(spark, demo, out)
    assert back.exceptAll(demo).count() == 0 and demo.exceptAll(back).count() == 0
    folders = {d for d in os.listdir(out) if d.startswith("location=")}
    assert "location=__HIVE_DEFAULT_PARTITION__" in folders and "location=3" in folders
    first = next(f for f in os.listdir(os.path.join(out, "location=3")) if f.endswith(".json"))
    with open(os.path.join(out, "location=3", first)) as fh:
        assert '"location"' not in fh.readline()


def test_read_location_partition_reads_only_its_folder(spark, tables):
    demo = load_table(spark, tables["odd"], "demographic")
    out = os.path.join(_tmp(), "export")
    exports.export_by_location(spark, demo, out)
    part = exports.read_location_partition(spark, out, 3)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        part.explain()
    # Spark leaves out the other folders only for a condition that it lists as a partition filter.
    assert re.search(r"PartitionFilters: \[[^\]]*location#\d+ <?=+>? 3", plan.getvalue())
    assert_matches(part, tables["odd"], "SELECT * FROM demographic WHERE location = 3")


def test_demographic_csv_import_round_trip(spark, tables):
    demo = load_table(spark, tables["odd"], "demographic")
    path = os.path.join(_tmp(), "demo_csv")
    write_csv(demo, path)
    back = exports.run_ingest_demographic_csv(spark, path, os.path.join(_tmp(), "table"))
    assert back.exceptAll(demo).count() == 0 and demo.exceptAll(back).count() == 0


def test_medications_csv_keeps_null_empty_and_spaces_apart(spark, tables):
    # made-up rows: NULL, empty text, spaces, quotes and commas
    odd = spark.createDataFrame([(None, 1, "A;B"), ("", None, ""), (" 12", 2, " x ; "), ('q"1', 3, "a,b"),
                                 ("7 ", None, None)], MEDICATIONS)
    meds = load_table(spark, tables["odd"], "medications").unionByName(odd)
    path = os.path.join(_tmp(), "meds_csv")
    write_csv(meds, path, null_value=exports.NULL_MARKER)
    back = exports.run_ingest_medications_csv(spark, path, os.path.join(_tmp(), "table"))
    assert back.exceptAll(meds).count() == 0 and meds.exceptAll(back).count() == 0


def test_declared_schema_binds_by_position(spark):
    # made-up CSV with a wrong header, extra, short and malformed fields
    path = os.path.join(_tmp(), "bind.csv")
    with open(path, "w", newline="") as fh:
        fh.write("x,y,z,extra\r\n1,2,a,9\r\n2,oops,b,9\r\n3,2.0,\"\",9\r\n4\r\n5,,,\r\n6, 7,NA,1\r\n")
    rows = read_csv_declared(spark, path, "k INT, v INT, t STRING").orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(1, 2, "a"), (2, None, "b"), (3, None, None), (4, None, None),
                                        (5, None, None), (6, None, "NA")]


def test_headerless_fields_by_position(spark):
    # made-up header-less lines
    path = os.path.join(_tmp(), "lines.txt")
    with open(path, "w") as fh:
        fh.write("101,3,1,5\n 102,,0,\n103,x7,2,1\n104\n")
    got = read_delimited_fields(spark, path, {"seqn": 0, "rooms": 1}, {"rooms": "int"}).collect()
    assert [tuple(r) for r in got] == [("101", 3), (" 102", None), ("103", None), ("104", None)]


def test_headerless_questionnaire_round_trip(spark, tables):
    quest = load_table(spark, tables["odd"], "questionnaire")
    path = os.path.join(_tmp(), "q_lines")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in quest.columns]
    quest.select(F.concat_ws(",", *fields)).write.text(path)
    back = exports.run_ingest_questionnaire_headerless(spark, path)
    want = quest.select("seqn", "rooms")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_positional_binding_of_parquet(spark):
    # made-up table whose column names differ from the declared ones
    df = spark.createDataFrame([(1, 2, 3, 4, 5.5, 6, "extra")], "a long, b int, c int, d int, e double, f int, g string")
    bound = __import__("vitalstat.sources.tables", fromlist=["x"]).bind_by_position(df, DEMOGRAPHIC)
    assert bound.columns == [f.name for f in DEMOGRAPHIC.fields]
    assert tuple(bound.first()) == (1, 2, 3, 4, 5.5, 6)
