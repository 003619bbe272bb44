"""Reports on the hand-made fixture, checked against values worked out by hand."""

import math

import pytest

from costgrid.plans import allocation, feeds, revised
from tests.fixtures import d, golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_project_totals(src):
    got = {r.project_uuid: (r.project_total_usf, r.project_total_desks)
           for r in feeds.project_totals(src.floors).collect()}
    assert set(got) == {"A", "B", "C", "E"}
    assert got["A"] == (1000.0, 10.0)
    assert got["B"] == (500.0, 0.0)
    assert approx(got["C"][0], 0.00002) and approx(got["C"][1], 0.02)


def test_latest_plan_submission_keeps_whole_submission_and_undated_winner(src):
    rows = feeds.latest_plan_submission(src.plan_budgets).collect()
    assert sorted((r.id, r.description) for r in rows) == [
        (2, "Chairs"), (2, "Walls"), (3, "Misc"), (5, "Walls")]


def test_revision_lines_use_implied_then_daily_rate(src):
    rows = {(r.revision_uuid, r.line_item): r for r in revised.converted_revision_lines(src).collect()}
    assert approx(rows[("r1", "walls")].factor, 2.0)
    assert approx(rows[("r1", "walls")].converted_budget, 3000.0)
    assert approx(rows[("r1", "chairs")].daily_rate, 1.25)
    assert approx(rows[("r1", "chairs")].converted_budget, 1000.0)
    assert rows[("r2", "walls")].factor == 1.0
    assert ("r1", "junk") not in rows
    assert ("r3", "refund") not in rows
    assert not any(k[0] in ("r4", "r5") for k in rows)


LINE_EXPECTED = {
    # (project, category, item, signed, revised date, revised currency): (plan, revised, paid) per USF
    ("A", "hard cost", "walls", d("02-02"), d("04-01"), "£ GBP"): (2.0, 3.0, 0.5),
    ("A", "hard cost", "walls", d("02-02"), d("05-01"), "$ USD"): (2.0, 0.6, 0.5),
    ("A", "hard cost", "walls", None, None, None): (None, None, 0.1),
    ("A", "hard cost", "doors", None, None, None): (None, None, 0.4),
    ("A", "ff  e", "chairs", d("02-02"), None, None): (1.0, None, None),
    ("A", "ff e", "chairs", None, d("04-01"), "£ GBP"): (None, 1.0, None),
    ("B", "soft cost", "design", None, None, None): (None, None, 0.5),
    ("B", "soft cost", "design", None, d("04-02"), "£ GBP"): (None, 2.0, None),
    ("B", "#div/0!", "error", None, d("04-02"), "£ GBP"): (None, 0.1, None),
    ("C", "other", "misc", None, None, None): (100000.0, None, None),
}
DESK_FACTOR = {"A": 100.0, "B": 500.0, "C": 0.001}


def test_reconciliation(src):
    rec = allocation.reconcile_totals(src)
    got = {(r.project_uuid, r.amount): r for r in rec.collect()}
    expected = {("A", "plan"): (3000, 5000, 2000), ("A", "paid"): (1300, 1500, 500),
                ("B", "paid"): (250, 250, 250), ("C", "plan"): (2, 2, 2)}
    for key, (source, line, project) in expected.items():
        r = got[key]
        assert approx(r.source_total, source)
        assert approx(r.line_report_total, line)
        assert approx(r.project_report_total, project)
    assert got[("A", "plan")].line_matches is False
    assert got[("B", "paid")].line_matches is True and got[("B", "paid")].project_matches is True
    assert got[("B", "plan")].source_total is None and got[("B", "plan")].line_matches is None
