"""Column expressions shared by the analyses (all built-in Spark functions, no UDFs)."""

from vitalstat.functions.keys import numeric_seqn, plain_seqn, seqn_text
from vitalstat.functions.labels import severity_level, zero_filled
from vitalstat.functions.tokens import clean_token, split_list, standard_name

__all__ = [
    "clean_token",
    "numeric_seqn",
    "plain_seqn",
    "seqn_text",
    "severity_level",
    "split_list",
    "standard_name",
    "zero_filled",
]
