"""Double payments, forecasts, chargebacks and totals by level on rows whose results are easy to state."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from costgrid.plans import chargeback, forecast, levels, payments
from costgrid.plans.cross_rates import cross_rates
from costgrid.schemas import schema_of
from costgrid.sources.loader import Sources
from tests.compare import data_dir, duck_rows


def test_double_payments_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    day = date(2020, 1, 1)
    rows = [(i, pick.choice([1, 2, None]), pick.choice([None, *[day + timedelta(days=pick.randrange(90))] * 9]), "HARD COST",
             pick.choice([Decimal("10.00"), Decimal("10.01"), Decimal(0), Decimal(-10), None])) for i in pick.sample(range(1000), 300)]
    rows += [(2000 + i, 3, day, None, Decimal(7)) for i in range(40)] + [(1999, 3, day + timedelta(days=30), None, Decimal(7))]
    found = payments.likely_double_payments(spark.createDataFrame(rows, schema_of("ledger_postings"))).collect()
    valid = [r for r in rows if r[1] is not None and r[2] is not None and r[4] is not None and r[4] > 0]
    expected = set()
    for r in valid:
        twins = [t for t in valid if t[1] == r[1] and t[4] == r[4] and (t[2], t[0]) < (r[2], r[0]) and (r[2] - t[2]).days <= 30]
        if twins:
            last = max(twins, key=lambda t: (t[2], t[0]))
            expected.add((r[0], r[1], r[2], r[4], len(twins), last[0], (r[2] - last[2]).days))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_backtest_beats_recent_spend_and_knows_nothing_later(spark):
    src = Sources.from_directory(spark, data_dir("sf0.1"))
    rows = [r for r in forecast.forecast_project_spend(src).collect() if r.run == "backtest"]
    assert len(rows) >= 500
    error, naive = (sum(abs(r[c] - r.actual_paid) for r in rows) for c in ("forecast_paid", "recent_paid"))
    assert error <= 0.9 * naive
    later = F.col("posted_date") >= F.lit(rows[0].first_month)
    changed = src.get("ledger_postings").withColumn(
        "paid_amount", F.when(later, F.col("paid_amount") * 3 + 100).otherwise(F.col("paid_amount")).cast("decimal(18,2)"))
    again = forecast.forecast_project_spend(Sources(spark, {"ledger_postings": changed, "projects": src.projects})).where(
        "run = 'backtest'").collect()
    assert {(r.project_uuid, r.forecast_paid) for r in again} == {(r.project_uuid, r.forecast_paid) for r in rows}


def test_charges_add_up_to_the_cent(spark):
    src = Sources.from_directory(spark, data_dir("odd"))
    rows = chargeback.floor_chargeback(src).collect()
    _, expected = duck_rows(chargeback.FLOOR_CHARGEBACK_SQL, data_dir("odd"))
    assert {tuple(r) for r in rows} == set(expected)
    paid = spark.createDataFrame([("A", "x", Decimal("-0.10")), ("A", None, Decimal("100.00"))],
                                 "project_uuid string, category string, paid decimal(28,2)")
    floors = spark.createDataFrame([(i, "A", None, Decimal(1), 1) for i in (3, 1, 2)], schema_of("floors"))
    charged = {(r.category, r.floor_id): r.paid for r in chargeback.charge_to_floors(paid, floors).collect()}
    assert charged == {(None, 1): Decimal("33.34"), (None, 2): Decimal("33.33"), (None, 3): Decimal("33.33"),
                       ("x", 1): Decimal("-0.03"), ("x", 2): Decimal("-0.03"), ("x", 3): Decimal("-0.04")}


def test_levels_add_up(spark):
    rows = levels.cost_totals_by_level(Sources.from_directory(spark, data_dir("odd"))).collect()
    assert sum(r.level == "portfolio" for r in rows) == 1
    names = ["item", "category", "project", "portfolio"]
    for below, above, keys in zip(names, names[1:], (2, 1, 0)):
        sums = defaultdict(lambda: [0.0] * 4)
        for r in rows:
            if r.level == below:
                sums[tuple(r[1:1 + keys])] = [a + (b or 0) for a, b in zip(sums[tuple(r[1:1 + keys])], r[4:])]
        for r in rows:
            if r.level == above:
                assert all(abs(a - (b or 0)) <= 1e-6 * max(1, abs(a)) for a, b in zip(sums[tuple(r[1:1 + keys])], r[4:]))


def test_stored_rates_win_and_short_chains_come_first(spark):
    day = date(2020, 1, 1)
    rows = [(day, "A", "B", 2.0), (day, "B", "C", 3.0), (day, "A", "D", 5.0), (day, "D", "C", 7.0), (day, "C", "E", 2.0),
            (day, "B", "A", 0.4), (day, "A", "A", 1.0), (day, "X", "A", None), (day, "X", "B", 0.0),
            (day + timedelta(days=1), "E", "F", 2.0)]
    rows += rows[:1]
    found = {(r.date.day, r.from_currency, r.to_currency): (r.steps, r.next_currency, round(r.rate, 9))
             for r in cross_rates(spark.createDataFrame(rows, schema_of("fx_rates"))).collect()}
    assert len(found) == 5 * 4 + 2
    assert found[1, "A", "B"] == (1, "B", 2.0) and found[1, "B", "A"] == (1, "A", 0.4)
    assert found[1, "C", "B"] == (1, "B", round(1 / 3, 9)) and found[1, "A", "C"] == (2, "B", 6.0)
    assert found[1, "A", "E"] == (3, "B", 12.0) and found[1, "E", "A"] == (3, "C", round(0.5 / 3 * 0.4, 9))
    assert found[2, "F", "E"] == (1, "E", 0.5)
