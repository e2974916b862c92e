"""Splitting and cleaning of delimited lists such as ``drug_names`` and ``side_effects``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(text: Column | str, sep: str = ";") -> Column:
    """Split a delimited list, dropping trailing empty tokens.

    All trailing separators are deleted before splitting, so ``'a;'`` gives ``['a']``,
    ``';'`` gives ``[]``, ``''`` gives ``['']`` and ``'a;;b'`` gives ``['a', '', 'b']``.
    Tokens are kept verbatim. NULL stays NULL, which ``explode`` turns into no rows.
    """
    text = _col(text)
    s = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{s})+\\z", "")
    emptied = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(emptied, F.array().cast("array<string>")).otherwise(F.split(stripped, s, -1))


def clean_token(token: Column | str) -> Column:
    """Trim U+0020 spaces, drop one final full stop, then trim spaces again.

    An empty result means the token carries no name and should be dropped by the caller.
    """
    once = F.trim(_col(token))
    return F.trim(F.regexp_replace(once, "\\.\\z", ""))


def standard_name(token: Column | str) -> Column:
    """A drug name without spaces and no-break spaces around it, in upper case."""
    return F.upper(F.btrim(_col(token), F.lit(" \u00a0")))
