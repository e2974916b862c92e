"""Drug mentions and respondent linkage.

A *mention* is one token of a medication row's ``drug_names`` list. Counts over mentions
weight a respondent by how often a drug is listed, not by person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstat.functions.keys import numeric_seqn
from vitalstat.functions.tokens import clean_token, split_list, standard_name


#: Rows of one task where lists are split: their drugs, and the effects of these, are many times as many.
ROWS_PER_TASK = 250_000


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with those of one ``key`` together, in more parts the more rows there are.

    Whatever is then grouped by ``key``, alone or with other columns, stays in its part, so split
    lists are never shuffled and a task needs no more memory for a larger table.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // ROWS_PER_TASK)), key)


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """The number ``n`` of different values of ``key``, nulls aside; equal ones meet in a part, see ``dealt_by``."""
    return dealt_by(rows.select(key).where(F.col(key).isNotNull()), key).agg(F.count_distinct(key).alias("n"))


def medication_lists(medications: DataFrame) -> DataFrame:
    """``seqn`` with the drug list of every row that has one.

    Also accepts a materialised mention table (``seqn``, ``drug_name``), which is passed
    on as it is, so the drug analyses can reuse it instead of splitting the lists again.
    """
    if "drug_names" not in medications.columns and "drug_name" in medications.columns:
        return medications.select("seqn", "drug_name")
    return medications.select("seqn", "drug_names").where(F.col("drug_names").isNotNull())


def explode_mentions(df: DataFrame, names: str = "drug_names", *, out: str = "drug_name",
                     clean: bool = False, upper: bool = False, sep: str = ";") -> DataFrame:
    """One row per token of ``df[names]``, other columns carried along.

    Rows with a NULL list yield nothing. ``upper`` upper-cases the list first (full Unicode);
    ``clean`` trims spaces and one final full stop from each token and drops empty ones.
    Rows that already hold one token in ``out`` (a mention table) are not split again.
    """
    if names not in df.columns and out in df.columns:
        exploded = df.withColumn(out, F.upper(F.col(out))) if upper else df
    else:
        text = F.upper(F.col(names)) if upper else F.col(names)
        keep = [c for c in df.columns if c != names]
        exploded = df.where(F.col(names).isNotNull()).select(*keep, F.explode(split_list(text, sep)).alias(out))
    if clean:
        exploded = exploded.withColumn(out, clean_token(out)).where(F.col(out) != F.lit(""))
    return exploded


def link_numeric(rows: DataFrame, demographic: DataFrame, columns: list[str], *,
                 text_col: str = "seqn", key: str = "respondent") -> DataFrame:
    """Pair text-keyed rows with every demographic row whose seqn equals their numeric reading.

    Rows whose text is not numeric never match; they are filtered out before the shuffle so
    that no NULL key lands on one reducer. ``columns`` are the demographic columns to carry;
    the integer id is carried as ``key``. Pairs of one id share a part, see ``dealt_by``.
    """
    left = dealt_by(rows.withColumn(key, numeric_seqn(text_col)).where(F.col(key).isNotNull()), key)
    right = demographic.select(F.col("seqn").alias(key), *columns)
    return left.join(right, key)


def drugs_held(medications: DataFrame, holder: Column, name: str = "respondent") -> DataFrame:
    """Distinct pairs of a holder, such as a respondent's number, and a ``drug_name`` in standard form.

    Rows without a holder and empty names are left out. Lists are shuffled whole, and the drugs of
    one holder share a part, see ``dealt_by``.
    """
    lists = dealt_by(medication_lists(medications).withColumn(name, holder).where(F.col(name).isNotNull()), name)
    named = explode_mentions(lists).select(name, standard_name("drug_name").alias("drug_name"))
    return named.where(F.col("drug_name") != "").distinct()
