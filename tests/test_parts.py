"""Drug lists are dealt by respondent, in more parts for larger tables, and split only then."""

import re

import pytest

from vitalstat.operators import mentions
from vitalstat.plans import associations, drugs, side_effects

PEOPLE = 60


@pytest.fixture()
def survey(spark, monkeypatch):
    """Made-up tables: every respondent takes the drugs A and B, which share the effect x."""
    monkeypatch.setattr(mentions, "ROWS_PER_TASK", 3)
    return {"medications": spark.createDataFrame([(str(i), 2, "A;B") for i in range(PEOPLE)],
                                                 "seqn string, medicine_count int, drug_names string"),
            "demographic": spark.createDataFrame([(i, 1) for i in range(PEOPLE)], "seqn long, location int"),
            "side_effects": spark.createDataFrame([("a", "x,y"), ("B", "x")], "drug_name string, side_effects string")}


@pytest.mark.parametrize("function, read, want", [
    (drugs.drug_users_by_location, ["medications", "demographic"], {("A", 1, PEOPLE), ("B", 1, PEOPLE)}),
    (drugs.drug_prevalence, ["medications", "demographic"], {("A", PEOPLE, 1.0), ("B", PEOPLE, 1.0)}),
    (side_effects.side_effects_per_respondent, ["medications", "side_effects"], {(str(i), 2, 2) for i in range(PEOPLE)}),
    (associations.shared_side_effects, ["medications", "side_effects"], {(i, "x", 2, "A;B") for i in range(PEOPLE)}),
])
def test_more_rows_make_more_parts(survey, function, read, want):
    result = function(*[survey[t] for t in read])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\((respondent|seqn)#\d+L?, {PEOPLE // 3}\)", plan)
    assert {tuple(r) for r in result.collect()} == want


def test_effects_are_merged_before_they_are_counted(survey):
    result = side_effects.side_effect_exposure_by_location(
        survey["medications"], survey["side_effects"], survey["demographic"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[side_effect#\d+, location#\d+, respondent#", plan)
    assert {tuple(r) for r in result.collect()} == {("x", 1, PEOPLE), ("y", 1, PEOPLE)}


def test_respondents_are_counted_in_parts(survey):
    result = mentions.distinct_keys(survey["demographic"].union(survey["demographic"]), "seqn")
    assert result.first()["n"] == PEOPLE
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(seqn#\d+L?, (\d+)\)", plan.split("Initial Plan")[0]) == [str(2 * PEOPLE // 3)]
