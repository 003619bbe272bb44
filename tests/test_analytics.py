"""Analytics and exchange rate checks on the hand-made fixture, with results worked out by hand."""

import pytest

from costgrid.plans import analytics, feeds, fx_checks, phases, revised
from costgrid.schemas import ROLE_SCHEMAS
from tests.fixtures import d, golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def assert_rows(df, expected, columns=None):
    """The rows of ``df``, in any order; numbers may differ in the last places."""
    def order(row):
        return tuple((v is None, str(v)) for v in row if not isinstance(v, float))

    got = sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=order)
    expected = sorted(expected, key=order)
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in wanted)


def test_ledger_sums_per_project(src):
    sums = analytics.job_cost_project_sums(src)
    assert_rows(sums, [("A", 4, 1300.0, 2600.0, 3900.0, 5200.0, 6500.0, 1.3),
                       ("B", 1, 250.0, 500.0, 750.0, 1000.0, 1250.0, 0.5)])
    assert_rows(analytics.top_projects_by_paid_per_usf(sums), [(1, "A", 1.3), (2, "B", 0.5)])
    assert_rows(analytics.top_projects_by_paid_per_usf(sums, n=1), [(1, "A", 1.3)])
    assert_rows(analytics.cost_per_usf_histogram(sums), [(0, 2)])
    assert_rows(analytics.projected_overrun_projects(sums), [])


def test_projected_overruns(spark):
    sums = spark.createDataFrame(
        [("A", 120.0, 100.0), ("B", 100.0, 100.0), ("C", 5.0, 0.0), ("D", None, 1.0), ("E", 1.0, None)],
        "project_uuid STRING, projected DOUBLE, ledger_budget DOUBLE")
    assert_rows(analytics.projected_overrun_projects(sums),
                [("A", 120.0, 100.0, 20.0, 0.2), ("C", 5.0, 0.0, 5.0, None)])


def test_category_shares_and_rates(src):
    assert_rows(analytics.category_spend_share(feeds.job_lines(src)),
                [("A", "HARD COST", 1200.0, 12 / 13), ("A", "Hard Cost", 100.0, 1 / 13), ("B", "SOFT COST", 250.0, 1.0)])
    assert_rows(analytics.portfolio_category_rates(feeds.job_cost_rates(src)),
                [("HARD COST", 1, 1200.0, 1000.0, 1.2), ("Hard Cost", 1, 100.0, 1000.0, 0.1),
                 ("SOFT COST", 1, 250.0, 500.0, 0.5)])


def test_budgets_against_spend_and_plan(src):
    assert_rows(analytics.budget_vs_actual_by_category(src), [
        ("A", "hard cost", 3600.0, 1300.0, 2300.0), ("A", "ff e", 1000.0, None, None),
        ("B", "soft cost", 1000.0, 250.0, 750.0), ("B", "#div/0!", 50.0, None, None)])
    # A's first budget is 2500 at its implied rate of 1.6, its second 600.
    assert_rows(analytics.plan_vs_revised_by_project(src), [
        ("A", 3000.0, 4600.0, 1600.0, 1600 / 3000), ("B", None, 950.0, None, None), ("C", 2.0, None, None, None)])


def test_budget_changes_between_revisions_and_phases(src):
    assert_rows(analytics.revision_budget_change(src), [
        ("b1", "r1", 2500.0, "r0", 7000.0, -4500.0), ("b2", "r2", 600.0, None, None, None),
        ("b3", "r3", 950.0, None, None, None), ("b4", "r4", 10.0, None, None, None)])
    assert_rows(phases.revised_totals_by_iteration(src), [
        ("b1", "i1", "r1", 2500.0, 1.6, 4000.0), ("b2", "i1", "r2", 600.0, 1.0, 600.0), ("b4", "i1", "r4", 10.0, 1.0, 10.0)],
        ["budget_uuid", "iteration_uuid", "revision_uuid", "budget", "factor", "converted_budget"])


def test_lines_without_a_rate_and_rates_of_earlier_days(src):
    assert_rows(fx_checks.fx_coverage_gaps(revised.converted_revision_lines(src)), [(d("04-02"), "£ GBP", "GBP", 2, 1050.0)])
    assert_rows(fx_checks.revised_amounts_asof_fx(src), [
        ("r1", "Walls", d("04-01"), 1875.0), ("r1", "Chairs", d("04-01"), 1000.0), ("r2", "Walls", None, None),
        ("r3", "Design", d("04-01"), 1250.0), ("r3", "Error", d("04-01"), 62.5)],
        ["revision_uuid", "raw_description", "rate_date", "usd_budget"])


def test_repeated_and_monthly_rates(spark):
    rates = spark.createDataFrame([
        (d("04-01"), "GBP", "USD", 1.25), (d("04-01"), "GBP", "EUR", 1.1), (d("04-01"), "GBP", "EUR", 1.1),
        (d("04-10"), "GBP", "USD", 1.35), (d("05-01"), "GBP", "USD", None)], ROLE_SCHEMAS["fx_rates"])
    assert_rows(fx_checks.fx_duplicate_rates(rates), [(d("04-01"), "GBP", 3, 2, 2, 1.1, 1.25)])
    assert_rows(fx_checks.fx_monthly_summary(rates), [
        ("GBP", "USD", d("04-01"), 2, 1.25, 1.35, 1.3, 1.35), ("GBP", "EUR", d("04-01"), 1, 1.1, 1.1, 1.1, 1.1)])
