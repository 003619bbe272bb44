"""Small hand-made source tables with results worked out by hand.

Five projects A to E: A has two budgets and a superseded plan submission,
B has zero desks, C has only unknown floor areas (so it still reports, with
tiny totals), D has zero area (dropped), E's newest revision is deleted.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from costgrid.schemas import ROLE_SCHEMAS
from costgrid.sources.loader import Sources


def d(md: str) -> date:
    m, dd = md.split("-")
    return date(2019, int(m), int(dd))


def ts(md: str, hm: str = "00:00") -> datetime:
    m, dd = md.split("-")
    h, mi = hm.split(":")
    return datetime(2019, int(m), int(dd), int(h), int(mi))


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def golden_rows() -> dict[str, list[tuple]]:
    projects = [(1001, "A", "Alpha", "active"), (1002, "B", "Beta", "active"),
                (1003, "C", "Gamma", "active"), (1004, "D", "Delta", "closed"),
                (1005, "E", "Epsilon", "active")]
    floors = [(1, "A", "F1", D(600), 6), (2, "A", "F2", D(400), 4), (3, "B", "F1", D(500), 0),
              (4, "C", "F1", None, None), (5, "C", "F2", None, None), (6, "D", "F1", D(0), 5),
              (7, "E", "F1", D(100), 2)]
    plan = [
        (1, 1001, d("01-01"), d("01-02"), "hard_costs", "Walls", D(9000), "USD"),
        (2, 1001, d("02-01"), d("02-02"), "hard_costs", "Walls", D(2000), "USD"),
        (2, 1001, d("02-01"), d("02-02"), "ff__e", "Chairs", D(1000), "USD"),
        (3, 1003, None, None, None, "Misc", D(2), "USD"),
        (4, 1003, d("03-01"), d("03-02"), "hard_costs", "Walls", D(50), "USD"),
        (5, 1004, d("01-01"), d("01-02"), "hard_costs", "Walls", D(700), "USD"),
    ]

    def job(code, cat, item, paid):
        return (code, cat, item, D(paid), D(2 * paid), D(3 * paid), D(4 * paid), D(5 * paid))

    jobs = [job(1001, "HARD COST", "Walls", 300), job(1001, "HARD COST", "WALLS", 500),
            job(1001, "Hard Cost", "Walls", 100), job(1001, "HARD COST", "Doors", 400),
            job(1002, "SOFT COST", "Design", 250), job(9999, "HARD COST", "Walls", 1)]
    budgets = [("b1", "A", "Budget 1", ts("01-01")), ("b2", "A", "Budget 2", ts("01-01")),
               ("b3", "B", "Budget 3", ts("01-01")), ("b4", "E", "Budget 4", ts("01-01"))]
    iterations = [("i1", "b1", "Design", 1, ts("01-01"))]
    revisions = [
        ("r0", "b1", "i1", ts("03-01", "09:00"), False, ts("03-02")),
        ("r1", "b1", "i1", ts("04-01", "15:30"), False, ts("04-02")),
        ("r2", "b2", "i1", ts("05-01", "08:00"), False, ts("05-02")),
        ("r3", "b3", None, ts("04-02", "10:00"), False, ts("04-03")),
        ("r4", "b4", "i1", ts("01-01"), False, ts("01-02")),
        ("r5", "b4", "i1", ts("02-01"), True, ts("02-02")),
    ]

    def line(uid, rev, cat, desc, initial, final, cur, deleted=False):
        return (uid, rev, cat, desc, D(initial), D(final), cur, deleted, ts("06-01"))

    details = [
        line("d0", "r0", "hard_costs", "Walls", 7000, 7000, "$ USD"),
        line("d1", "r1", "hard_costs", "Walls", 3000, 1500, "£ GBP"),
        line("d2", "r1", "hard_costs", "Walls", 999, 999, "£ GBP", True),
        line("d3", "r1", "ff__e", "Chairs", 800, 800, "£ GBP"),
        line("d4", "r1", "12.5", "Junk", 200, 200, "£ GBP"),
        line("d5", "r2", "hard_costs", "Walls", 600, 600, "$ USD"),
        line("d6", "r3", "soft_costs", "Design", 1000, 1000, "£ GBP"),
        line("d7", "r3", "#DIV/0!", "Error", 50, 50, "£ GBP"),
        line("d8", "r3", "soft_costs", "Refund", -100, -100, "£ GBP"),
        line("d9", "r4", "hard_costs", "Walls", 10, 10, "$ USD"),
        line("d10", "r5", "hard_costs", "Walls", 20, 20, "$ USD"),
    ]
    fx = [(d("04-01"), "GBP", "USD", 1.25)]
    return {"projects": projects, "floors": floors, "plan_budgets": plan, "job_costs": jobs,
            "budgets": budgets, "iterations": iterations, "revisions": revisions,
            "revision_details": details, "fx_rates": fx}


def sources_from_rows(spark, rows: dict[str, list[tuple]], name: str | None = None) -> Sources:
    frames = {role: spark.createDataFrame(r, ROLE_SCHEMAS[role]) for role, r in rows.items()}
    return Sources(spark, frames, name=name)


def golden_sources(spark) -> Sources:
    return sources_from_rows(spark, golden_rows(), "golden")
