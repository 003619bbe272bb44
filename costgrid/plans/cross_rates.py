"""Exchange rates between any two currencies of a day, through others where no direct rate is stored."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written


def cross_rates(fx_rates: DataFrame) -> DataFrame:
    """Every ordered pair of currencies that a chain of one day's rates connects.

    A stored rate counts from its first to its second currency, and inverted the
    other way where that way has none. The chain with the fewest ``steps`` is used;
    among equally short ones the smallest second currency decides (``next_currency``),
    then the third, and so on. Each round adds the pairs one step further apart, so
    there are as many rounds as the longest chain has steps.
    """
    pair = ["date", "from_currency", "to_currency"]
    stored = fx_rates.where((F.col("rate") > 0) & (F.col("rate") < math.inf) & (F.col("from_currency") != F.col("to_currency"))
                            & F.col("date").isNotNull()).groupBy(*pair).agg(F.max("rate").alias("rate"))
    inverted = stored.select("date", F.col("to_currency").alias("from_currency"), F.col("from_currency").alias("to_currency"),
                             (1 / F.col("rate")).alias("rate"))
    steps = written(stored.unionByName(inverted.join(stored, pair, "left_anti")), "exchange-steps")
    found = steps.select(*pair, F.lit(1).alias("steps"), F.col("to_currency").alias("next_currency"), "rate")
    last, number = found, 1
    first_step = steps.select("date", "from_currency", F.col("to_currency").alias("via"), F.col("rate").alias("first_rate"))
    while True:
        number += 1
        onward = last.select("date", F.col("from_currency").alias("via"), "to_currency", "rate")
        longer = (first_step.join(onward, ["date", "via"]).where("from_currency != to_currency")
                  .join(found, pair, "left_anti").groupBy(*pair)
                  .agg(F.min(F.struct("via", (F.col("first_rate") * F.col("rate")).alias("rate"))).alias("chain")))
        last = written(longer.select(*pair, F.lit(number).alias("steps"), F.col("chain.via").alias("next_currency"),
                                     "chain.rate"), "exchange-chains")
        if last.isEmpty():
            return found
        found = found.unionByName(last)


# Plain SQL (DuckDB): all chains without a repeated currency, the best of each pair.
CROSS_RATES_SQL = """
WITH RECURSIVE stored AS (
  SELECT date, from_currency AS a, to_currency AS b, MAX(rate) AS rate FROM fx_rates
  WHERE rate > 0 AND isfinite(rate) AND from_currency <> to_currency GROUP BY ALL),
steps AS (
  SELECT * FROM stored
  UNION ALL
  SELECT date, b, a, 1 / rate FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.date = s.date AND t.a = s.b AND t.b = s.a)),
chains AS (
  SELECT date, a, b, [b] AS route, rate FROM steps
  UNION ALL
  SELECT c.date, c.a, s.b, list_append(c.route, s.b), c.rate * s.rate
  FROM chains c JOIN steps s ON s.date = c.date AND s.a = c.b
  WHERE s.b <> c.a AND NOT list_contains(c.route, s.b) AND len(c.route) < 4)
SELECT date, a AS from_currency, b AS to_currency, CAST(len(route) AS INTEGER) AS steps, route[1] AS next_currency, rate
FROM chains QUALIFY ROW_NUMBER() OVER (PARTITION BY date, a, b ORDER BY len(route), route) = 1
"""
