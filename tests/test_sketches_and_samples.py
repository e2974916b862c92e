"""Approximate and random queries checked against exact answers computed by Spark itself."""

import math

import pytest
from pyspark.sql import functions as F

from vitalstat.plans import demographics, drugs
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_approx_respondents_by_drug_within_bounds(spark, tables, scale):
    meds = load_table(spark, tables[scale], "medications")
    exact = (drugs.drug_mentions(meds).where(F.col("seqn").isNotNull())
             .groupBy("drug_name").agg(F.count_distinct("seqn").alias("exact")))
    got = drugs.approx_respondents_by_drug(meds).join(exact, "drug_name", "full").collect()
    assert all(r["exact"] is not None and r["approx_respondents"] is not None for r in got)
    err = [abs(r["approx_respondents"] - r["exact"]) / r["exact"] for r in got]
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert max(err) <= 0.15


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_drugs_by_location_within_five_percent(spark, tables, scale):
    meds = load_table(spark, tables[scale], "medications")
    demo = load_table(spark, tables[scale], "demographic")
    exact = (drugs.linked_mentions(meds, demo, ["location"]).groupBy("location")
             .agg(F.count_distinct("drug_name").alias("exact")))
    got = drugs.approx_distinct_drugs_by_location(meds, demo)
    rows = got.join(exact, got["location"].eqNullSafe(exact["location"]), "full").collect()
    assert rows and all(abs(r["approx_drugs"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_drugs_bounds(spark, tables, scale):
    meds = load_table(spark, tables[scale], "medications")
    counts = {r[0]: r[1] for r in drugs.drug_mentions(meds).groupBy("drug_name").count().collect()}
    total = sum(counts.values())
    top = drugs.approx_top_drugs(meds).collect()
    assert len(top) == 20 and len({r["drug_name"] for r in top}) == 20
    for r in top:
        assert counts[r["drug_name"]] <= r["approx_mentions"] <= counts[r["drug_name"]] + 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {d for d, c in counts.items() if c > twentieth + 0.001 * total}
    assert must <= {r["drug_name"] for r in top}


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_rank_within_one_percent(spark, tables, scale):
    demo = load_table(spark, tables[scale], "demographic")
    valid = demo.where(F.col("insurance_amount").isNotNull() & ~F.isnan("insurance_amount"))
    values = {}
    for r in valid.select("location", "insurance_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in demographics.approx_insurance_quantiles_by_location(demo).collect():
        xs = sorted(values[r["location"]])
        n = len(xs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(x < v for x in xs)
            upto = sum(x <= v for x in xs)
            assert v in xs
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sample_sizes_per_location(spark, tables, scale):
    demo = load_table(spark, tables[scale], "demographic")
    sizes = {r[0]: r[1] for r in demo.groupBy("location").count().collect()}
    sample = demographics.sample_respondents_by_location(demo)
    got = {r[0]: r[1] for r in sample.groupBy("location").count().collect()}
    for loc, n in sizes.items():
        k = got.get(loc, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1, (loc, n, k)
    assert sample.exceptAll(demo).count() == 0


def test_sample_fractions_per_location(spark, tables):
    demo = load_table(spark, tables["sf0.01"], "demographic")
    sample = demographics.sample_respondents_by_location(demo, {1: 1.0, None: 0.0})
    assert sample.where(F.col("location") != 1).count() == 0
    assert sample.count() == demo.where(F.col("location") == 1).count()


def test_top_drugs_of_equally_rare_names(spark):
    # made-up lists: no name is frequent
    meds = spark.range(30_000).select(F.col("id").cast("string").alias("seqn"), F.lit(1).alias("medicine_count"),
                                      F.concat(F.lit("DRUG"), "id").alias("drug_names"))
    assert drugs.approx_top_drugs(meds).count() == 20
