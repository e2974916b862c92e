"""Reusable operators composed from Spark's DataFrame API."""

from vitalstat.operators.bands import join_bands
from vitalstat.operators.components import connected_components
from vitalstat.operators.crosstab import crosstab_counts, pivot_observed
from vitalstat.operators.mentions import drugs_held, explode_mentions, link_numeric, medication_lists
from vitalstat.operators.sql import sql_over
from vitalstat.operators.topk import top_k, top_k_per_group
from vitalstat.operators.windows import running_mean

__all__ = [
    "connected_components",
    "crosstab_counts",
    "drugs_held",
    "explode_mentions",
    "join_bands",
    "link_numeric",
    "medication_lists",
    "pivot_observed",
    "running_mean",
    "sql_over",
    "top_k",
    "top_k_per_group",
]
