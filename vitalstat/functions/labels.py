"""Labels and value rules shared by several analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Junk-food severity labels and their inclusive upper bounds on the mean frequency:
# up to 12, up to 24, and above 24.
SEVERITY_MODERATE = "can have 3-4 times more"
SEVERITY_LIMIT = "limit reached"
SEVERITY_DANGER = "dangerousFrequency"
MODERATE_MAX = 12
LIMIT_MAX = 24

# Diet groups by milk-diet code: positive codes are labelled vegan, the rest non-vegan.
VEGAN = "vegan"
NON_VEGAN = "non_vegan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_level(mean: Column | str) -> Column:
    """Severity label of a mean junk-food frequency; NULL stays NULL."""
    m = _col(mean)
    return (F.when(m <= MODERATE_MAX, F.lit(SEVERITY_MODERATE))
            .when(m <= LIMIT_MAX, F.lit(SEVERITY_LIMIT))
            .when(m > LIMIT_MAX, F.lit(SEVERITY_DANGER)))


def zero_filled(value: Column | str) -> Column:
    """A double with NULL and NaN replaced by 0."""
    v = _col(value).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
