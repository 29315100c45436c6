"""Every analysis with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from result_checks import assert_matches_sql

from awardlens.plans import census, composition, loads, quality
from awardlens.sources.tables import load_tables

# (module, query): the module holds run_<query> and <QUERY>_SQL beside each other.
CASES = [
    ("keys", "stem_code_list"),
    ("keys", "award_key"),
    ("keys", "cip_code_normalise"),
    ("keys", "demographic_key"),
    ("facts", "completions_current"),
    ("facts", "year_range_facts"),
    ("composition", "stem_long"),
    ("composition", "total_awards"),
    ("composition", "award_race_share"),
    ("composition", "award_race_share_by_sex"),
    ("composition", "award_race_share_all_years"),
    ("composition", "award_totals"),
    ("composition", "award_bars"),
    ("composition", "award_race_stack"),
    ("composition", "award_race_fill"),
    ("composition", "race_totals"),
    ("composition", "race_cells"),
    ("composition", "award_fractions"),
    ("composition", "award_total_summary"),
    ("composition", "abundance_matrix"),
    ("composition", "abundance_margins"),
    ("composition", "abundance_transpose"),
    ("census", "census_baseline"),
    ("census", "composition_with_census"),
    ("census", "census_representation_gap"),
    ("trends", "yearly_long"),
    ("trends", "degree_panel"),
    ("trends", "share_trend"),
    ("trends", "sex_split_trend"),
    ("trends", "stem_share_trend"),
    ("trends", "stem_fraction_by_race"),
    ("trends", "stem_total_awards_by_year"),
    ("quality", "sex_split_mismatches"),
    ("quality", "race_total_mismatches"),
    ("quality", "facts_validation_report"),
    ("quality", "revision_deltas"),
    ("quality", "total_row_check"),
    ("quality", "code_book_coverage"),
    ("quality", "award_levels_present"),
    ("loads", "extract_lines_parse"),
    ("loads", "bad_line_quarantine"),
    ("loads", "file_year_tags"),
    ("loads", "yearly_store_write"),
    ("loads", "new_year_load"),
    ("fields", "stem_top_fields_by_race"),
    ("fields", "field_sex_balance"),
    ("rarefaction", "hash_rarefied_counts"),
    ("institutions", "institution_share_concentration"),
    ("institutions", "leading_institutions_composition"),
    ("census", "census_representation_gap_by_year"),
    ("fields", "stem_family_composition"),
    ("trends", "stem_share_trend_by_race"),
    ("trends", "stem_share_change"),
    ("rarefaction", "hash_rarefied_counts_by_year"),
    ("trends", "stem_sex_split_trend"),
    ("trends", "family_share_trend"),
    ("institution_types", "institution_type_composition"),
    ("institution_types", "institution_peer_comparison"),
    ("institution_types", "standardised_stem_rate"),
    ("moved_fields", "moved_field_series"),
    ("stable_fields", "stable_field_series"),
    ("separation", "race_separation_stages"),
    ("share_changes", "share_change_decomposition"),
    ("share_changes", "stem_field_access"),
    ("summary_cube", "award_summary_cube"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name):
    mod = importlib.import_module(f"awardlens.plans.{module}")
    df = getattr(mod, f"run_{name}")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["award_race_share", "stem_share_trend", "facts_validation_report"])
def test_matches_sql_at_larger_scale(spark, sf01, name):
    module = {"award_race_share": "composition", "stem_share_trend": "trends"}.get(name, "quality")
    mod = importlib.import_module(f"awardlens.plans.{module}")
    assert_matches_sql(getattr(mod, f"run_{name}")(spark, sf01), sf01, getattr(mod, f"{name.upper()}_SQL"))


def test_one_year_report_returns_the_composition_and_writes_chart_tables(spark, sf001, scratch):
    from awardlens.plans import composition, loads
    from awardlens.sources.tables import load_tables

    out = loads.one_year_composition_report(load_tables(spark, sf001), scratch, depth=1000, seed=1)
    assert_matches_sql(out, sf001, composition.AWARD_RACE_SHARE_SQL)
    side = spark.read.parquet(f"{scratch}/award_totals")
    assert_matches_sql(side, sf001, composition.AWARD_TOTALS_SQL)
    cells = spark.read.parquet(f"{scratch}/race_cells")
    assert sum(r.cells for r in cells.collect()) == 100


@pytest.mark.parametrize("depth", [1000, 31382])
def test_rarefied_counts_within_six_deviations(spark, sf01, depth):
    import math

    from awardlens.plans import rarefaction

    drawn = {(r.Award, r.var): r.val for r in rarefaction.run_rarefied_counts(spark, sf01, depth=depth, seed=7).collect()}
    comp = {}
    for r in rarefaction.core_counts(rarefaction.one_year(load_tables(spark, sf01))).collect():
        comp[(r.award_label, r.variable)] = r.n or 0
    assert set(drawn) == set(comp)
    for award in {a for a, _ in comp}:
        counts = {v: n for (a, v), n in comp.items() if a == award}
        total = sum(counts.values())
        got = {v: drawn[(award, v)] for v in counts}
        if total <= depth:
            assert got == counts
            continue
        assert sum(got.values()) == depth
        for v, n in counts.items():
            assert 0 <= got[v] <= n
            p = n / total
            sd = math.sqrt(depth * p * (1 - p) * (total - depth) / (total - 1))
            assert abs(got[v] - depth * p) <= 6 * sd + 1e-9


def test_hash_rarefied_counts_below_the_group_totals(spark, sf01):
    from awardlens.plans import rarefaction

    df = rarefaction.run_hash_rarefied_counts(spark, sf01, depth=1000, seed=3)
    assert_matches_sql(df, sf01, rarefaction.hash_rarefied_counts_sql(1000, 3))
    kept, whole = {}, {}
    for r in df.collect():
        kept[r.Award] = kept.get(r.Award, 0) + r.val
    for r in rarefaction.core_counts(rarefaction.one_year(load_tables(spark, sf01))).collect():
        whole[r.award_label] = whole.get(r.award_label, 0) + (r.n or 0)
    assert kept == {a: min(n, 1000) for a, n in whole.items()}
    assert any(n > 1000 for n in whole.values())


def test_hash_rarefied_counts_by_year_below_the_group_totals(spark, sf01):
    from awardlens.plans import rarefaction

    df = rarefaction.run_hash_rarefied_counts_by_year(spark, sf01, depth=300, seed=4)
    assert_matches_sql(df, sf01, rarefaction.hash_rarefied_counts_sql(300, 4, by_year=True))


def test_rarefied_composition_shares_sum_to_one(spark, sf01):
    from awardlens.plans import rarefaction

    rows = rarefaction.run_rarefied_composition(spark, sf01, depth=1000, seed=3).collect()
    groups = {r.award_group for r in rows}
    assert groups <= {"PhD", "Masters", "Bachelors", "Associates"}
    for g in groups:
        assert sum(r.share for r in rows if r.award_group == g) == pytest.approx(1.0)
    assert not {r.race for r in rows} & {"MultiRacial", "PacificIslander", "UnknownRace"}


@pytest.mark.parametrize(
    "run",
    [
        composition.run_award_race_share,
        composition.run_award_race_share_by_sex,
        composition.run_award_race_share_all_years,
        census.run_composition_with_census,
        quality.run_code_book_coverage,
        quality.run_award_levels_present,
        loads.run_one_year_composition_report,
    ],
)
def test_labelled_results_can_be_stored(spark, sf001, scratch, run):
    path = os.path.join(scratch, "stored")
    result = run(spark, sf001)
    result.write.parquet(path)
    assert spark.read.parquet(path).columns == result.columns
