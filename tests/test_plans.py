"""Physical plan properties that keep the analyses fast at scale."""

import contextlib
import io

import pytest

from vitalstat.plans import demographics, diet, drugs, linkage, side_effects
from vitalstat.sources.tables import load_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark, tables):
    return {n: load_table(spark, tables["sf0.001"], n)
            for n in ("demographic", "medications", "questionnaire", "diet", "side_effects", "age_ranges")}


def _analyses(t):
    return {
        "avg_insurance_by_location": demographics.avg_insurance_by_location(t["demographic"]),
        "age_range_by_location": demographics.age_range_by_location(t["demographic"], t["age_ranges"]),
        "moving_avg_insurance": demographics.moving_avg_insurance(t["demographic"], 3),
        "top_insured_per_location": demographics.top_insured_per_location(t["demographic"]),
        "drug_mentions_by_location": drugs.drug_mentions_by_location(t["medications"], t["demographic"]),
        "drug_users_by_location": drugs.drug_users_by_location(t["medications"], t["demographic"]),
        "nutrient_intake_by_drug": diet.nutrient_intake_by_drug(t["medications"], t["diet"]),
        "junk_food_severity_by_drug": diet.junk_food_severity_by_drug(t["medications"], t["questionnaire"], 30),
        "space_per_person": diet.space_per_person(t["demographic"], t["questionnaire"]),
        "orphan_medications": linkage.orphan_medications(t["medications"], t["demographic"]),
        "side_effects_per_respondent": side_effects.side_effects_per_respondent(t["medications"], t["side_effects"]),
    }


def test_no_python_evaluation_in_any_plan(t):
    for name, df in _analyses(t).items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_band_join_broadcasts_the_bands(t):
    plan = _plan(demographics.age_range_by_location(t["demographic"], t["age_ranges"]))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan


def test_top_k_takes_ordered_without_a_full_sort(t):
    plan = _plan(diet.space_per_person(t["demographic"], t["questionnaire"]))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(t):
    plan = _plan(demographics.top_insured_per_location(t["demographic"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(t):
    plan = _plan(drugs.drug_mentions_by_location(t["medications"], t["demographic"]))
    assert "PushedFilters: [IsNotNull(drug_names)]" in plan
    assert "ReadSchema: struct<seqn:string,drug_names:string>" in plan


def test_counts_are_partially_aggregated_before_the_shuffle(t):
    plan = _plan(drugs.drug_mentions_by_location(t["medications"], t["demographic"]))
    assert "partial_count" in plan
