import tempfile

import pytest

from tests.compare import assert_matches
from vitalstat.plans import linkage as lk
from vitalstat.plans import side_effects as se
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]

CASES = {
    "medicine_count_mismatch": (lk, lambda t: lk.medicine_count_mismatch(t["medications"])),
    "orphan_medications": (lk, lambda t: lk.orphan_medications(t["medications"], t["demographic"])),
    "seqn_match_report": (lk, lambda t: lk.seqn_match_report(t["medications"], t["demographic"])),
    "side_effect_pairs": (se, lambda t: se.side_effect_pairs(t["side_effects"])),
    "side_effects_for_drugs": (se, lambda t: se.side_effects_for_drugs(t["side_effects"], se.EXAMPLE_DRUGS)),
    "side_effects_for_drugs_clean": (
        se, lambda t: se.side_effects_for_drugs(t["side_effects"], se.EXAMPLE_DRUGS, clean=True)),
    "side_effect_frequency": (se, lambda t: se.side_effect_frequency(t["side_effects"])),
    "side_effect_catalogue_conflicts": (se, lambda t: se.side_effect_catalogue_conflicts(t["side_effects"])),
    "side_effects_per_respondent": (
        se, lambda t: se.side_effects_per_respondent(t["medications"], t["side_effects"])),
    "side_effect_exposure_by_location": (
        se, lambda t: se.side_effect_exposure_by_location(t["medications"], t["side_effects"], t["demographic"])),
}
ORDERED = {"side_effect_frequency"}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, tables, scale, name):
    folder = tables[scale]
    t = {n: load_table(spark, folder, n) for n in ("medications", "demographic", "side_effects")}
    module, build = CASES[name]
    assert_matches(build(t), folder, getattr(module, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_writes_both_tables(spark, tables, scale):
    folder = tables[scale]
    meds = load_table(spark, folder, "medications")
    out = tempfile.mkdtemp(prefix="quarantine-") + "/medications"
    result = lk.quarantine_medications(spark, meds, out)
    assert_matches(result, folder, lk.QUARANTINE_MEDICATIONS_SQL)
    clean, rejected = (spark.read.parquet(f"{out}/table={name}") for name in ("clean", "quarantine"))
    assert clean.where("reason IS NOT NULL").count() == rejected.where("reason IS NULL").count() == 0
    assert clean.count() + rejected.count() == meds.count()


def test_unknown_and_repeated_drug_arguments_change_nothing(spark, tables):
    cat = load_table(spark, tables["odd"], "side_effects")
    once = {r[0] for r in se.side_effects_for_drugs(cat, ["nevamycal"]).collect()}
    again = {r[0] for r in se.side_effects_for_drugs(cat, ["NEVAMYCAL", "nevamycal", "no-such"]).collect()}
    assert once == again and once
    assert se.side_effects_for_drugs(cat, []).count() == 0
