"""Unusual payments against exact ranks over all earlier payments, and month by month against all at once."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from costgrid.plans import payment_watch
from costgrid.sources.loader import Sources
from tests.compare import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_usual_rates_stay_within_their_rank_and_counts_are_exact(spark, scratch_dir, folder):
    src = Sources.from_directory(spark, data_dir(folder))
    found = payment_watch.watch_payments(src, scratch_dir).collect()
    rates = defaultdict(list)
    for r in payment_watch.payment_rates(src).select("month", "category", "rate").collect():
        rates[r.month.year * 12 + r.month.month, r.category].append(r.rate)
    assert len(found) == len(rates)
    for r in found:
        number = r.month.year * 12 + r.month.month
        own = rates[number, r.category]
        before = sorted(x for back in range(1, 13) for x in rates.get((number - back, r.category), ()))
        assert (r.postings, r.baseline_postings) == (len(own), len(before))
        if not before:
            assert r.usual_max is None and r.unusual is None
            continue
        first, last = bisect_left(before, r.usual_max) + 1, bisect_right(before, r.usual_max)
        wanted, off = math.ceil(0.99 * len(before) - 1e-9), math.ceil(0.005 * len(before) - 1e-9)
        assert first <= last and first <= wanted + off and last >= wanted - off
        assert r.unusual == sum(x > r.usual_max for x in own)


def test_adding_months_equals_computing_all(spark, scratch_dir):
    src = Sources.from_directory(spark, data_dir("sf0.01"))
    postings = src.get("ledger_postings")
    middle = postings.selectExpr("percentile_approx(unix_date(posted_date), 0.7) as d").first().d
    since = date.fromordinal(date(1970, 1, 1).toordinal() + middle)

    def with_postings(rows):
        return Sources(spark, {"projects": src.projects, "floors": src.floors, "ledger_postings": rows})

    whole = payment_watch.watch_payments(src, f"{scratch_dir}/whole").collect()
    payment_watch.watch_payments(with_postings(postings.where(postings.posted_date < since)), f"{scratch_dir}/steps")
    # Without the older postings: what was stored of them is enough.
    newer = with_postings(postings.where(postings.posted_date >= since.replace(day=1)))
    for _ in range(2):
        steps = payment_watch.watch_payments(newer, f"{scratch_dir}/steps", since).collect()
        assert Counter(steps) == Counter(whole)
    stored = [payment_watch.unusual_payments(spark, f"{scratch_dir}/{name}").collect() for name in ("whole", "steps")]
    assert Counter(stored[0]) == Counter(stored[1]) and len(stored[0]) == sum(r.unusual or 0 for r in whole) > 0
