"""Drugs that respondents take together: association rules and side effects that add up.

Both start from the distinct drugs of each respondent, whose id is read as a number, so repeated
lists and the spelling of names in upper or lower case change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.functions.tokens import standard_name
from vitalstat.operators.mentions import drugs_held
from vitalstat.plans._sql import HELD_CTE
from vitalstat.plans._sql import standard_name as standard_name_sql
from vitalstat.sources.tables import cut_lineage, load_table

RULES = "antecedent string, consequent string, respondents long, confidence double, lift double"


def _marked(baskets: DataFrame, names: list[str]) -> DataFrame:
    """For a few thousand baskets at a time a table of bits: a row for each of ``names``, a bit for each basket."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drugs = batch.column("drugs")
            rows, found = pc.list_parent_indices(drugs), pc.index_in(drugs.flatten(), pa.array(names, pa.string()))
            frequent = found.is_valid()
            holds = np.zeros((len(names), -(-batch.num_rows // 64) * 64), bool)
            holds[found.filter(frequent).to_numpy(), rows.filter(frequent).to_numpy()] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(holds, axis=1).tobytes()], pa.binary())], ["bits"])

    return baskets.select("drugs").mapInArrow(bits, "bits binary")


def _larger(sets: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], list[int]]:
    """Sets with one more member whose subsets are all in ``sets``: all but the last member, and what can be the last."""
    lasts: dict[tuple[int, ...], list[int]] = {}
    for *first, last in sorted(sets):
        lasts.setdefault(tuple(first), []).append(last)
    out = {}
    for first, ends in lasts.items():
        for i, end in enumerate(ends):
            start = (*first, end)
            more = [x for x in ends[i + 1:] if all((*start[:k], *start[k + 1:], x) in sets for k in range(len(first)))]
            if more:
                out[start] = more
    return out


def _holders(marked: DataFrame, count: int, tried: dict[tuple[int, ...], list[int]], least: int) -> dict[tuple[int, ...], int]:
    """Of the sets ``tried``, those that at least ``least`` baskets hold, and how many do."""
    sets = [(*first, last) for first, ends in tried.items() for last in ends]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            for bits in batch.column("bits").to_pylist():
                holds = np.frombuffer(bits, np.uint64).reshape(count, -1)
                total += np.concatenate([np.bitwise_count(holds[ends] & np.bitwise_and.reduce(holds[list(first)]))
                                         .sum(axis=1, dtype=np.int64) for first, ends in tried.items()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(total)], ["place", "n"])

    found = marked.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {sets[r["place"]]: r["n"] for r in found.where(F.col("n") >= least).collect()}


def drug_association_rules(medications: DataFrame, min_percent: int = 2) -> DataFrame:
    """Which drugs go together with a further one: a row per frequent set of drugs and drug in it.

    A set is frequent if at least ``min_percent`` percent of the respondents with any drug hold all
    of it. ``consequent`` is one drug, ``antecedent`` the others, sorted and joined by ``;``.
    ``confidence`` is the share of the antecedent's holders that hold the consequent too, ``lift``
    that share divided by the consequent's share of all respondents.

    Every respondent becomes one bit for each frequent drug. A set can only be frequent if all its
    subsets are, so sets grow by one drug at a time, and each size takes one pass over the bits. Only
    the frequent sets and their counts leave the executors.
    """
    held = drugs_held(medications, numeric_seqn("seqn"))
    baskets = cut_lineage(held.groupBy("respondent").agg(F.collect_list("drug_name").alias("drugs")).select("drugs"))
    everyone = baskets.count()
    least = max(1, -(-everyone * min_percent // 100))  # in whole respondents, so the boundary is exact
    users = baskets.select(F.explode("drugs").alias("drug_name")).groupBy("drug_name").agg(F.count("*").alias("n"))
    single = {r["drug_name"]: r["n"] for r in users.where(F.col("n") >= least).collect()}
    names = sorted(single)
    level = {(i,): single[name] for i, name in enumerate(names)}
    frequent = dict(level)
    marked = cut_lineage(_marked(baskets, names)) if len(names) > 1 else None
    while tried := _larger(level):
        level = _holders(marked, len(names), tried, least)
        frequent |= level
    rules = []
    for drugs, n in frequent.items():
        for i, last in enumerate(drugs if len(drugs) > 1 else ()):
            rest = (*drugs[:i], *drugs[i + 1:])
            confidence = n / frequent[rest]
            rules.append((";".join(names[x] for x in rest), names[last], n, confidence,
                          confidence / (frequent[last,] / everyone)))
    return medications.sparkSession.createDataFrame(rules, RULES)


def catalogue_effects(side_effects: DataFrame) -> DataFrame:
    """Distinct pairs of a catalogue drug and one of its effects, both in standard form."""
    listed = side_effects.select(standard_name("drug_name").alias("drug_name"),
                                 F.explode(F.split("side_effects", ",")).alias("effect"))
    plain = F.lower(F.trim(F.regexp_replace(F.trim("effect"), r"\.\z", "")))
    return listed.select("drug_name", plain.alias("side_effect")).where(F.col("side_effect") != "").distinct()


def shared_side_effects(medications: DataFrame, side_effects: DataFrame) -> DataFrame:
    """Effects that at least two drugs of a respondent have, with the number and names of those drugs.

    A respondent with one drug of the catalogue cannot have any, and is dropped before drugs are
    replaced by their effects. Of the others, only effects that come up again among their drugs are
    grouped. Effects meet within a respondent only, so one that nearly every drug has makes no group
    larger than any other.
    """
    effects = catalogue_effects(side_effects)
    listed = effects.groupBy("drug_name").agg(F.collect_list("side_effect").alias("effects"))
    known = drugs_held(medications, numeric_seqn("seqn")).join(listed, "drug_name")
    several = (known.groupBy("respondent")
               .agg(F.collect_list("drug_name").alias("drugs"), F.sort_array(F.flatten(F.collect_list("effects"))).alias("effects"))
               .where(F.size("drugs") > 1))
    # Found in a step before drugs become rows, so once for each respondent.
    again = F.array_distinct(F.filter("effects", lambda effect, i: effect == F.get("effects", i + 1)))
    taken = several.select("respondent", "drugs", again.alias("again")).select("respondent", "again", F.explode("drugs").alias("drug_name"))
    return (taken.join(effects, "drug_name").where(F.array_contains("again", F.col("side_effect")))
            .groupBy("respondent", "side_effect").agg(F.array_sort(F.collect_list("drug_name")).alias("drugs"))
            .select(F.col("respondent").alias("seqn"), "side_effect", F.size("drugs").cast("long").alias("drugs"),
                    F.array_join("drugs", ";").alias("drug_names")))


SHARED_SIDE_EFFECTS_SQL = f"""
WITH {HELD_CTE},
listed AS (SELECT {standard_name_sql('drug_name')} AS drug_name, unnest(string_split(side_effects, ',')) AS t FROM side_effects),
effects AS (SELECT DISTINCT drug_name, lower(trim(regexp_replace(trim(t, ' '), '\\.$', ''), ' ')) AS side_effect FROM listed)
SELECT seqn, side_effect, count(*) AS drugs, string_agg(drug_name, ';' ORDER BY drug_name) AS drug_names
FROM held JOIN effects USING (drug_name) WHERE side_effect <> '' GROUP BY seqn, side_effect HAVING count(*) > 1
"""


def run_drug_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_association_rules(load_table(spark, tables_dir, "medications"))


def run_shared_side_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_side_effects(load_table(spark, tables_dir, "medications"), load_table(spark, tables_dir, "side_effects"))
