"""Paid ledger spend charged to floors in whole cents that add up exactly.

Each floor of a project owes its share by area. Shares are rounded down to cents,
and the cents still missing go to the floors that lost most by rounding. All
amounts are whole numbers (cents, and hundred-thousandths of a square foot), so no
share is ever compared as a floating point number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.operators import rank_newest_first
from costgrid.plans.feeds import JOB_COST_RATES_SQL, UNKNOWN_FLOOR_USF, job_lines
from costgrid.sources.loader import Sources

_WHOLE = "decimal(38,0)"


def _divided(total: Column, by: Column) -> tuple[Column, Column]:
    """Quotient (rounded towards minus infinity) and rest of two whole numbers; ``by`` is above 0."""
    rest = F.pmod(total, by)
    return ((total - rest) / by).cast(_WHOLE), rest


def charge_to_floors(amounts: DataFrame, floors: DataFrame) -> DataFrame:
    """``amounts`` (``project_uuid``, ``category``, ``paid``) spread over the floors of each project.

    The floors' areas must add up to more than 0 in every project. The charges of
    an amount add up to it to the cent, however many floors the project has.
    """
    area = (F.coalesce("floor_usf", F.lit(UNKNOWN_FLOOR_USF)) * 100_000).cast(_WHOLE)
    weighted = floors.where("project_uuid is not null").select("project_uuid", "floor_id", area.alias("area"))
    totals = weighted.groupBy("project_uuid").agg(F.sum("area").cast(_WHOLE).alias("whole_area"))
    owed = amounts.select(F.struct("project_uuid", "category").alias("charge"), "project_uuid",
                          (F.col("paid") * 100).cast(_WHOLE).alias("cents")).join(totals, "project_uuid")
    # cents * area / whole_area in two steps, which keeps the products short.
    per_area, rest = _divided(F.col("cents"), F.col("whole_area"))
    split = owed.select("*", per_area.alias("per_area"), rest.alias("rest")).join(weighted, "project_uuid")
    more, lost = _divided((F.col("rest") * F.col("area")).cast(_WHOLE), F.col("whole_area"))
    shares = split.select("charge", "floor_id", (-F.col("floor_id")).alias("order"), "whole_area", lost.alias("lost"),
                          (F.col("per_area") * F.col("area") + more).cast(_WHOLE).alias("share"))
    # Numbered over all tasks: one project may have any share of the floors.
    ranked = rank_newest_first(shares, group="charge", newest="lost", tiebreak="order",
                               keep=["charge", "floor_id", "whole_area", "lost", "share"])
    missing = ranked.groupBy(F.col("charge").alias("of"), "whole_area").agg(F.sum("lost").alias("lost")).select(
        "of", (F.col("lost") / F.col("whole_area")).cast(_WHOLE).alias("missing"))
    cents = F.col("share") + (F.col("rn") <= F.col("missing")).cast("int")
    return ranked.join(missing, F.col("charge").eqNullSafe(F.col("of"))).select(
        "charge.project_uuid", "charge.category", "floor_id", (cents / 100).cast("decimal(28,2)").alias("paid"))


def floor_chargeback(src: Sources) -> DataFrame:
    """Paid ledger spend of every sized project and ledger category, charged to the project's floors."""
    paid = job_lines(src).groupBy("project_uuid", "category").agg(F.sum("paid_amount").alias("paid"))
    return charge_to_floors(paid.where("paid is not null"), src.floors)


# Plain SQL (DuckDB) with whole numbers of any length.
FLOOR_CHARGEBACK_SQL = f"""
WITH amounts AS (
  SELECT p.uuid AS project_uuid, j.category, CAST(SUM(j.paid_amount) * 100 AS HUGEINT) AS cents
  FROM job_costs j JOIN projects p ON p.id = j.project_id
  WHERE p.uuid IN (SELECT project_uuid FROM ({JOB_COST_RATES_SQL}))
  GROUP BY ALL HAVING COUNT(j.paid_amount) > 0),
areas AS (SELECT project_uuid, floor_id, CAST(COALESCE(floor_usf, 0.00001) * 100000 AS HUGEINT) AS area FROM floors),
shares AS (
  SELECT a.project_uuid, a.category, f.floor_id, a.cents, a.cents * f.area AS product,
         SUM(f.area) OVER (PARTITION BY a.project_uuid, a.category) AS whole
  FROM amounts a JOIN areas f USING (project_uuid)),
rounded AS (
  SELECT *, CAST((product % whole + whole) % whole AS HUGEINT) AS lost FROM shares),
placed AS (
  SELECT *, (product - lost) // whole AS share,
         cents - SUM((product - lost) // whole) OVER (PARTITION BY project_uuid, category) AS missing,
         ROW_NUMBER() OVER (PARTITION BY project_uuid, category ORDER BY lost DESC, floor_id) AS place
  FROM rounded)
SELECT project_uuid, category, floor_id,
       CAST((share + CAST(place <= missing AS INTEGER)) / 100 AS DECIMAL(28,2)) AS paid
FROM placed
"""
