"""Data-quality checks on the hand-made fixture, with results worked out by hand."""

import pytest
from costgrid.plans import quality
from tests.fixtures import golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def test_dropped_feed_rows(src):
    got = {(r.feed, r.reason): (r.rows, r.codes) for r in quality.dropped_feed_rows(src).collect()}
    # Ledger code 9999 names no project; plan code 1004 (project D) has zero area.
    assert got == {("job", "unknown_code"): (1, 1), ("plan", "unsized"): (1, 1)}


def test_resolve_project_codes(src):
    got = {r.project_code: (r.project_uuid, r.plan_rows, r.job_rows, r.sized)
           for r in quality.resolve_project_codes(src).collect()}
    assert got == {1001: ("A", 3, 4, True), 1002: ("B", 0, 1, True), 1003: ("C", 2, 0, True),
                   1004: ("D", 1, 0, False), 9999: (None, 0, 1, False)}


def test_revision_iteration_check(src):
    got = {r.uuid: (r.iteration_rows, r.same_budget)
           for r in quality.revision_iteration_check(src.revisions, src.iterations).collect()}
    assert got == {"r0": (1, True), "r1": (1, True), "r2": (1, False), "r3": (0, None),
                   "r4": (1, False), "r5": (1, False)}


def test_deleted_latest_and_orphans(src):
    deleted = quality.deleted_latest_revision_budgets(src.budgets, src.revisions).collect()
    assert [(r.budget_uuid, r.revision_uuid, r.live_older) for r in deleted] == [("b4", "r5", 1)]
    assert quality.orphan_budgets(src.budgets, src.projects, src.revisions).count() == 0


def test_junk_labels(src):
    junk = quality.junk_category_details(src.revision_details).collect()
    assert [(r.uuid, r.revised_category) for r in junk] == [("d4", "12.5")]
