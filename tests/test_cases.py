"""Single edge cases, each a small change to the hand-made fixture."""

import math

from costgrid.functions import revised_category
from costgrid.plans import feeds, revised
from tests.fixtures import D, d, golden_rows, sources_from_rows, ts


def _src(spark, **changes):
    rows = golden_rows()
    rows.update(changes)
    return sources_from_rows(spark, rows)


def _plan(pid, code, sub, cat, desc, cost, signed=None):
    return (pid, code, sub, signed, cat, desc, D(cost), "USD")


def _line(uid, rev, cat, desc, initial, final, cur="£ GBP", deleted=False):
    return (uid, rev, cat, desc, D(initial), D(final), cur, deleted, ts("06-01"))


def test_same_day_submissions_highest_id_wins(spark):
    plan = [_plan(7, 1001, d("02-01"), "hard_costs", "Walls", 1),
            _plan(9, 1001, d("02-01"), "hard_costs", "Walls", 2),
            _plan(8, 1001, d("02-01"), "hard_costs", "Walls", 3)]
    ids = {r.id for r in feeds.latest_plan_submission(_src(spark, plan_budgets=plan).plan_budgets).collect()}
    assert ids == {9}


def test_null_id_winner_selects_nothing(spark):
    plan = [_plan(None, 1001, d("03-01"), "hard_costs", "Walls", 1),
            _plan(4, 1001, d("02-01"), "hard_costs", "Walls", 2)]
    assert feeds.latest_plan_submission(_src(spark, plan_budgets=plan).plan_budgets).count() == 0


def test_null_delete_flag_drops_the_line(spark):
    details = [_line("x1", "r1", "hard_costs", "Walls", 10, 10, deleted=None)]
    assert revised.live_revision_details(_src(spark, revision_details=details).revision_details).count() == 0


def test_label_cleaning_edge_cases(spark):
    df = spark.createDataFrame([("",), ("a___b",), ("1_2",), (None,), ("straße_costs",)], "c STRING")
    got = [r[0] for r in df.select(revised_category("c")).collect()]
    assert got == ["", "A  B", "1 2", "OTHER", "STRASSE COST"]


def test_spelling_variants_sum_apart_at_line_grain_and_together_per_revision(spark):
    details = [_line("x1", "r1", "hard_costs", "Walls", 100, 100, "$ USD"),
               _line("x2", "r1", "HARD COSTS", "Walls", 200, 200, "$ USD")]
    src = _src(spark, revision_details=details)
    lines = revised.revision_line_amounts(src.revision_details).collect()
    assert sorted(r.budget for r in lines) == [100.0, 200.0]
    line_rates = revised.revised_line_rates(src).collect()
    assert max(r.revised_budget_per_usf for r in line_rates) * 1000 == 200.0
    totals = revised.revision_totals(src.revision_details).collect()
    assert [r.budget for r in totals] == [300.0]


def test_zero_initial_is_dropped_and_null_initial_uses_daily_rate(spark):
    details = [_line("x1", "r1", "hard_costs", "Walls", 0, 100),
               _line("x2", "r1", "ff__e", "Chairs", None, 100),
               _line("x3", "r1", "fees", "Permit", 100, 0)]
    src = _src(spark, revision_details=details)
    rows = {r.line_item: r for r in revised.revised_line_rates(src).collect()}
    assert set(rows) == {"chairs"}
    assert math.isclose(rows["chairs"].revised_budget_per_usf * 1000, 125.0)


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
