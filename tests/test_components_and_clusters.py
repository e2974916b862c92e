import pytest
from pyspark.sql import functions as F

from vitalstat.functions import split_list
from vitalstat.operators import connected_components
from vitalstat.plans import diet, drugs
from vitalstat.sources.tables import load_table


def _union_find_components(lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tokens in lists:
        for t in tokens:
            parent.setdefault(t, t)
        for t in tokens[1:]:
            a, b = find(tokens[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    return {t: (min(ms), len(ms)) for ms in members.values() for t in ms}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drug_components_match_union_find(spark, tables, scale):
    meds = load_table(spark, tables[scale], "medications")
    lists = [[t for t in r[0] if t != ""]
             for r in meds.where(F.col("drug_names").isNotNull()).select(split_list("drug_names")).collect()]
    want = _union_find_components([sorted(set(ts)) for ts in lists if ts])
    got = {r["drug_name"]: (r["component"], r["size"]) for r in drugs.drug_cooccurrence_components(meds).collect()}
    assert got == want


def test_long_chain_converges(spark):
    # made-up chain graph: node i linked to node i+1, labels must all be the least node
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "src string, dst string")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    labels = connected_components(nodes, edges).collect()
    assert len(labels) == n + 1 and {r["component"] for r in labels} == {"n0000"}


def test_nutrient_clusters_cover_every_respondent(spark, tables):
    d = load_table(spark, tables["odd"], "diet")
    clusters = diet.nutrient_profile_clusters(d, k=4)
    rows = clusters.collect()
    seqns = {r[0] for r in d.where(F.col("seqn").isNotNull()).select("seqn").distinct().collect()}
    assert len(rows) == len(seqns) and {r["seqn"] for r in rows} == seqns
    assert {r["cluster"] for r in rows} <= set(range(4))
    again = {r["seqn"]: r["cluster"] for r in diet.nutrient_profile_clusters(d, k=4).collect()}
    assert again == {r["seqn"]: r["cluster"] for r in rows}
