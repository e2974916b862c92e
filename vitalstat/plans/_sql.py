"""SQL fragments shared by the reference statements of the analyses (DuckDB dialect)."""


def mentions_cte(text: str = "m.drug_names", cleaned: bool = False) -> str:
    """Mentions: one row per token of a non-NULL drug list, trailing ';' deleted before splitting."""
    inner = f"""
  SELECT m.*, unnest(CASE WHEN {text} <> '' AND regexp_replace({text}, ';+$', '') = ''
                          THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace({text}, ';+$', ''), ';') END) AS drug_name
  FROM medications m WHERE m.drug_names IS NOT NULL"""
    if cleaned:
        inner = f"""
  SELECT * REPLACE ({clean('drug_name')} AS drug_name) FROM ({inner})
  WHERE {clean('drug_name')} <> ''"""
    return f"mentions AS ({inner}\n)"


MENTIONS_CTE = mentions_cte()

def trim_spaces(col: str) -> str:
    """Remove leading and trailing U+0020 spaces only."""
    return f"regexp_replace({col}, '^ +| +$', '', 'g')"


# Numeric reading of a text id: whole part of digits[.digits], spaces trimmed.
def numeric_key(col: str) -> str:
    t = trim_spaces(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[0-9]+') AS BIGINT) END)")


def zero_filled(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END)"


def severity(col: str) -> str:
    return (f"(CASE WHEN {col} <= 12 THEN 'can have 3-4 times more' "
            f"WHEN {col} <= 24 THEN 'limit reached' WHEN {col} > 24 THEN 'dangerousFrequency' END)")


def clean(col: str) -> str:
    return trim_spaces(f"regexp_replace({trim_spaces(col)}, '\\.$', '')")


BANDED_DEMOGRAPHIC = """
banded AS (
  SELECT d.*, b.age_range FROM demographic d JOIN age_ranges b ON d.age BETWEEN b.min_age AND b.max_age
)"""


def standard_name(col: str) -> str:
    return f"upper(trim({col}, ' ' || chr(160)))"


# Distinct drugs of each respondent, in standard form: by text id, and by its numeric reading.
HELD_CTE = f"""
named AS (SELECT seqn, {standard_name("unnest(string_split(drug_names, ';'))")} AS drug_name FROM medications),
held_by_text AS (SELECT DISTINCT seqn, drug_name FROM named WHERE seqn IS NOT NULL AND drug_name <> ''),
held AS (SELECT DISTINCT {numeric_key('seqn')} AS seqn, drug_name FROM held_by_text WHERE {numeric_key('seqn')} IS NOT NULL)"""
