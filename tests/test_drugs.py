import pytest

from tests.compare import assert_matches
from vitalstat.plans import drugs as d
from vitalstat.sources.tables import load_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name, ordered", [
    ("drug_mentions", False),
    ("drug_mentions_by_location", False),
    ("drug_frequency_by_location_fixed", True),
    ("drug_frequency_by_location_upper", False),
    ("drug_frequency_by_location_clean", False),
    ("drug_users_by_location", False),
    ("drug_prevalence", True),
    ("drug_mentions_by_age_band", False),
    ("polypharmacy_by_age_band", False),
    ("unknown_drugs", True),
    ("drug_pair_cooccurrence", False),
])
def test_against_reference_sql(spark, tables, scale, name, ordered):
    folder = tables[scale]
    t = {n: load_table(spark, folder, n) for n in ("medications", "demographic", "age_ranges", "side_effects")}
    args = {
        "drug_mentions": ["medications"],
        "drug_pair_cooccurrence": ["medications"],
        "drug_mentions_by_age_band": ["medications", "demographic", "age_ranges"],
        "polypharmacy_by_age_band": ["medications", "demographic", "age_ranges"],
        "unknown_drugs": ["medications", "side_effects"],
    }.get(name, ["medications", "demographic"])
    result = getattr(d, name)(*[t[a] for a in args])
    assert_matches(result, folder, getattr(d, name.upper() + "_SQL"), ordered=ordered)


@pytest.mark.parametrize("scale", SCALES)
def test_drug_name_variants(spark, tables, scale):
    folder = tables[scale]
    assert_matches(d.drug_name_variants(load_table(spark, folder, "medications")), folder, d.DRUG_NAME_VARIANTS_SQL)


def test_analyses_reuse_the_mention_table(spark, tables, tmp_path):
    from vitalstat.plans import diet as dt
    from vitalstat.plans import side_effects as se
    folder = tables["odd"]
    t = {n: load_table(spark, folder, n) for n in ("medications", "demographic", "age_ranges", "questionnaire",
                                                    "diet", "side_effects")}
    path = str(tmp_path / "mentions")
    d.drug_mentions(t["medications"]).write.parquet(path)
    mentions = spark.read.parquet(path)
    builds = [
        lambda m: d.drug_mentions_by_location(m, t["demographic"]),
        lambda m: d.drug_frequency_by_location_upper(m, t["demographic"]),
        lambda m: d.drug_frequency_by_location_clean(m, t["demographic"]),
        lambda m: d.drug_users_by_location(m, t["demographic"]),
        lambda m: d.drug_mentions_by_age_band(m, t["demographic"], t["age_ranges"]),
        lambda m: d.polypharmacy_by_age_band(m, t["demographic"], t["age_ranges"]),
        lambda m: d.unknown_drugs(m, t["side_effects"]),
        lambda m: d.drug_pair_cooccurrence(m),
        lambda m: dt.drug_frequency_by_diet(m, t["questionnaire"], clean=True),
        lambda m: dt.nutrient_intake_by_drug(m, t["diet"]),
        lambda m: dt.junk_food_severity_by_drug(m, t["questionnaire"], 30),
        lambda m: se.side_effects_per_respondent(m, t["side_effects"]),
        lambda m: se.side_effect_exposure_by_location(m, t["side_effects"], t["demographic"]),
    ]
    from tests.compare import _key, _same
    for build in builds:
        from_lists, from_table = build(t["medications"]), build(mentions)
        assert from_lists.columns == from_table.columns
        a = sorted(map(tuple, from_lists.collect()), key=_key)
        b = sorted(map(tuple, from_table.collect()), key=_key)
        assert len(a) == len(b)
        assert all(all(_same(x, y, 1e-9) for x, y in zip(r, q)) for r, q in zip(a, b))
