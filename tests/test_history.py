"""Budget history against a day-by-day replay, and line changes applied to the version before."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from costgrid.plans import history
from costgrid.schemas import ROLE_SCHEMAS
from costgrid.sources.loader import Sources
from tests.compare import data_dir

START = datetime(2020, 1, 1)


def made_up_history(seed):
    """Two budgets with late, undated, tied and deleted revisions and lines."""
    pick = random.Random(seed)
    budgets = [(f"b{i}", "P", "Budget", START) for i in range(2)]
    revisions = [(f"r{i}", f"b{pick.randrange(2)}", None, pick.choice([None, START + timedelta(days=pick.randrange(8))]),
                  pick.choice([False, False, False, True, None]), START + timedelta(days=pick.randrange(20), hours=pick.randrange(24)))
                 for i in range(8)]
    lines = [(f"d{i}", f"r{pick.randrange(8)}", None, None, None, pick.choice([None, Decimal(-5), Decimal(0), Decimal(3), Decimal(9)]),
              pick.choice([None, "$ USD", "£ GBP"]), pick.choice([False, False, True, None]), START + timedelta(days=pick.randrange(25)))
             for i in range(30)]
    return budgets, revisions, lines


def state_on(day, budget, revisions, lines):
    known = [r for r in revisions if r[1] == budget and r[5].date() <= day]
    if not known:
        return None
    newest = max(known, key=lambda r: (r[3] is None, r[3] or START, r[0]))
    arrived = [x for x in lines if x[1] == newest[0] and x[7] is False and x[8].date() <= day]
    total = sum(x[5] for x in arrived if x[5] is not None)
    if newest[4] is not False or total <= 0:
        return None
    return newest[0], float(total), max((x[6] for x in arrived if x[6]), default=None)


def test_timeline_equals_a_replay_of_every_day(spark):
    for seed in range(4):
        budgets, revisions, lines = made_up_history(seed)
        frames = [spark.createDataFrame(rows, ROLE_SCHEMAS[role])
                  for role, rows in (("budgets", budgets), ("revisions", revisions), ("revision_details", lines))]
        rows = history.budget_timeline(*frames).collect()
        for budget in ("b0", "b1"):
            own = sorted((r for r in rows if r.budget_uuid == budget), key=lambda r: r.valid_from)
            for day in (START.date() + timedelta(days=i) for i in range(-1, 40)):
                found = [(r.revision_uuid, r.budget, r.currency) for r in own
                         if r.valid_from <= day <= (r.valid_to or date.max)]
                expected = state_on(day, budget, revisions, lines)
                assert found == ([expected] if expected else [])
            for a, b in zip(own, own[1:]):  # neighbouring runs differ in something
                assert a.valid_to < b.valid_from and (a.valid_to + timedelta(days=1) < b.valid_from
                                                      or a[2:5] != b[2:5])


def test_changes_lead_from_each_revision_to_the_next(spark):
    src = Sources.from_directory(spark, data_dir("odd"))
    changes = defaultdict(list)
    previous = {}
    for r in history.revision_line_changes(src.revisions, src.revision_details).collect():
        changes[r.revision_uuid].append(r)
        previous[r.revision_uuid] = r.previous_revision_uuid
    lines = defaultdict(dict)
    from pyspark.sql import functions as F

    from costgrid.functions import revised_category

    grouped = src.revision_details.where("is_deleted = false").groupBy(
        "revision_uuid", revised_category("category").alias("category"), F.lower("cost_description").alias("item")).agg(
        F.sum("final_cost").cast("double").alias("amount"), F.max("currency").alias("currency"))
    for r in grouped.collect():
        lines[r.revision_uuid][r.category, r.item] = (r.amount, r.currency)
    assert changes
    for revision, rows in changes.items():
        state = dict(lines[previous[revision]])
        for r in rows:
            key = (r.category, r.line_item)
            if r.change != "added":
                assert state.pop(key) == (r.previous_amount, r.previous_currency)
            if r.change != "removed":
                state[key] = (r.current_amount, r.current_currency)
        assert state == lines[revision]
