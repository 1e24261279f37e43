"""Row rules of the cleaned panel, the funnel and the short-well rule."""

from __future__ import annotations

from tests.helpers import exchanges, panel, row, well_months
from wellcast.operators import cleaning


def _ids(df):
    return sorted(r["remarks"] for r in df.select("remarks").collect())


def test_null_gas_kept_when_no_gas_is_negative(spark):
    p = panel(spark, [row(remarks="a", gas=None), row(remarks="b")])
    assert _ids(cleaning.clean_panel(p)) == ["a", "b"]


def test_null_gas_dropped_when_another_row_has_negative_gas(spark):
    p = panel(spark, [row(remarks="a", gas=None), row(remarks="b", gas=-5.0), row(remarks="c")])
    assert _ids(cleaning.clean_panel(p)) == ["c"]


def test_negative_gas_on_a_negative_oil_row_does_not_trigger_gas_rule(spark):
    # The oil rule removes the only negative gas first, so the null-gas row survives.
    p = panel(spark, [row(remarks="a", gas=None), row(remarks="b", oil=-1.0, gas=-5.0), row(remarks="c")])
    assert _ids(cleaning.clean_panel(p)) == ["a", "c"]


def test_type_rule_normalises_and_drops_other_types(spark):
    p = panel(spark, [
        row(remarks="tab", production_type="oil\t"), row(remarks="nbsp", production_type=" O&G "),
        row(remarks="gas", production_type="GAS"), row(remarks="null", production_type=None),
        row(remarks="mixed", production_type=" Oil & Gas"),
    ])
    out = cleaning.clean_panel(p)
    assert _ids(out) == ["mixed", "nbsp", "tab"]
    assert sorted(r[0] for r in out.select("production_type").collect()) == ["O&G", "OIL", "OIL & GAS"]


def test_days_and_month_rules(spark):
    p = panel(spark, [row(remarks="zero", days=0.0), row(remarks="null", days=None),
                      row(remarks="m0", month_no=0.0), row(remarks="mnull", month_no=None),
                      row(remarks="half", month_no=1.5), row(remarks="ok")])
    assert _ids(cleaning.clean_panel(p)) == ["half", "ok"]


def test_nan_oil_counts_as_null(spark):
    from wellcast.sources.tables import typed_panel
    p = typed_panel(panel(spark, [row(remarks="nan", oil=float("nan")), row(remarks="neg", oil=-1.0),
                                  row(remarks="ok")]))
    assert _ids(cleaning.clean_panel(p)) == ["ok"]


def test_repeated_rows_are_kept(spark):
    p = panel(spark, [row(remarks="x"), row(remarks="x")])
    assert _ids(cleaning.clean_panel(p)) == ["x", "x"]


def test_funnel_laws(spark):
    rows = well_months("A", 14) + well_months("B", 8) + [row(well_id="C", production_type="GAS")]
    rows.append(row(well_id="A", remarks="neg", oil=-3.0, month_no=5.0))
    p = panel(spark, rows)
    f = {r["step"]: r for r in cleaning.cleaning_funnel(p).collect()}
    assert f[1]["rows_before"] == len(rows)
    for s in range(2, 6):
        assert f[s]["rows_before"] == f[s - 1]["rows_after"]
    for s in range(1, 6):
        assert f[s]["rows_removed"] == f[s]["rows_before"] - f[s]["rows_after"]
    assert f[4]["rows_after"] == cleaning.clean_panel(p).count()
    assert f[1]["rows_removed"] == 1 and f[2]["rows_removed"] == 1
    assert f[5]["rows_after"] == 14 and f[5]["wells_after"] == 1


def test_short_well_rule_uses_largest_month(spark):
    rows = [r for r in well_months("GAPPY", 12) if r[2] in (1.0, 2.0, 12.0)] + well_months("SHORT", 11)
    out = cleaning.drop_short_wells(cleaning.clean_panel(panel(spark, rows)))
    assert {r[0] for r in out.select("well_id").distinct().collect()} == {"GAPPY"}


def test_rule_profile_matches_the_funnel(spark, sf001):
    from wellcast.sources import tables
    panel = tables.read_panel(spark, sf001)
    profile = cleaning.rule_profile(panel)
    funnel = {r["step"]: r["rows_removed"] for r in cleaning.cleaning_funnel(panel).collect()}
    assert profile.removed_per_rule() == [funnel[s] for s in range(1, 5)]
    assert profile.rule() == cleaning.negative_rule_for(cleaning.type_rule(panel))


def test_value_counts_options(spark):
    from wellcast.operators import profiling
    p = panel(spark, [row(reservoir="A"), row(reservoir="A"), row(reservoir="b"), row(reservoir=None),
                      row(reservoir=None), row(reservoir=None)])
    default = [(r["rank"], r["value"], r["n"]) for r in profiling.value_counts(p, "reservoir").collect()]
    assert default == [(1, "A", 2), (2, "b", 1)]
    with_null = [(r["value"], r["n"]) for r in profiling.value_counts(p, "reservoir", None, True).collect()]
    assert with_null == [(None, 3), ("A", 2), ("b", 1)]
    top1 = profiling.value_counts(p, "reservoir", 1).collect()
    assert [(r["value"], r["n"]) for r in top1] == [("A", 2)]


def test_reports_are_compared_next_to_their_well_and_year(spark):
    """Rows dealt out by all their columns lie between strangers, which pack badly."""
    dealt = exchanges(cleaning.latest_reports(panel(spark, [row()])))
    assert [d.split(", ")[:2] for d in dealt] == [["hashpartitioning(well_id", "_year"]]
