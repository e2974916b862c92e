"""Respondent-id matching.

``seqn`` is a 64-bit integer in ``demographic`` and free text elsewhere. Two matching rules
are used across the analyses:

* plain text: the text equals the integer written in plain decimal (``'123'`` but not
  ``'0123'``, ``'123.0'`` or ``' 123'``);
* numeric: the text, spaces trimmed, is digits optionally followed by ``.`` and digits, and
  its whole part equals the integer (``'000123'``, ``'123.0'`` and ``' 123'`` all match 123).

Both rules are turned into a nullable ``bigint`` key so that joins run on integers. A NULL
key matches nothing, and callers keep NULL-key rows out of shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
PLAIN_DECIMAL = r"^(0|-?[1-9][0-9]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_seqn(text: Column | str) -> Column:
    """Whole part of a numeric text id as ``bigint``; NULL when the text is not numeric."""
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint")
    return F.when(t.rlike(NUMERIC_TEXT), whole)


def plain_seqn(text: Column | str) -> Column:
    """The integer whose plain decimal text equals ``text``; NULL when there is none."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("bigint"))


def seqn_text(seqn: Column | str) -> Column:
    """An integer id written as plain decimal text."""
    return _col(seqn).cast("string")
