import pytest

from tests.compare import assert_matches
from vitalstat.plans import diet as d
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]

CASES = {
    "drug_frequency_by_diet": (lambda t: d.drug_frequency_by_diet(t["medications"], t["questionnaire"]), True),
    "drug_frequency_by_diet_clean": (
        lambda t: d.drug_frequency_by_diet(t["medications"], t["questionnaire"], clean=True), True),
    "nutrient_intake_by_drug": (lambda t: d.nutrient_intake_by_drug(t["medications"], t["diet"]), True),
    "nutrient_intake_by_drug_clean": (
        lambda t: d.nutrient_intake_by_drug(t["medications"], t["diet"], clean=True), True),
    "junk_food_severity_by_drug": (
        lambda t: d.junk_food_severity_by_drug(t["medications"], t["questionnaire"], 30), True),
    "junk_food_severity_by_drug_clean": (
        lambda t: d.junk_food_severity_by_drug(t["medications"], t["questionnaire"], 30, clean=True), True),
    "nutrient_intake_by_location": (lambda t: d.nutrient_intake_by_location(t["diet"], t["demographic"]), True),
    "nutrient_intake_by_diet_group": (lambda t: d.nutrient_intake_by_diet_group(t["diet"], t["questionnaire"]), False),
    "junk_food_by_age_band": (
        lambda t: d.junk_food_by_age_band(t["questionnaire"], t["demographic"], t["age_ranges"]), True),
    "junk_food_severity_by_location": (
        lambda t: d.junk_food_severity_by_location(t["questionnaire"], t["demographic"]), True),
    "sugar_by_severity_level": (lambda t: d.sugar_by_severity_level(t["questionnaire"], t["diet"]), False),
    "space_per_person_by_location": (
        lambda t: d.space_per_person_by_location(t["questionnaire"], t["demographic"]), True),
    "space_per_person": (lambda t: d.space_per_person(t["demographic"], t["questionnaire"]), True),
    "crowded_households": (lambda t: d.crowded_households(t["demographic"], t["questionnaire"]), True),
    "respondent_profile": (
        lambda t: d.respondent_profile(t["demographic"], t["questionnaire"], t["diet"], t["medications"]), False),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, tables, scale, name):
    folder = tables[scale]
    t = {n: load_table(spark, folder, n)
         for n in ("medications", "demographic", "age_ranges", "questionnaire", "diet")}
    build, ordered = CASES[name]
    assert_matches(build(t), folder, getattr(d, name.upper() + "_SQL"), ordered=ordered)


def test_ceiling_must_be_an_integer(spark, tables):
    t = {n: load_table(spark, tables["sf0.001"], n) for n in ("medications", "questionnaire")}
    with pytest.raises(TypeError):
        d.junk_food_severity_by_drug(t["medications"], t["questionnaire"], 30.5)


@pytest.mark.parametrize("scale", SCALES)
def test_diet_recall_conflicts(spark, tables, scale):
    folder = tables[scale]
    assert_matches(d.diet_recall_conflicts(load_table(spark, folder, "diet")), folder, d.DIET_RECALL_CONFLICTS_SQL)
