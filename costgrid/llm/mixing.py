"""Mix sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is the rate its
source needs to reach its share. The number comes from inverting the Poisson
distribution at a uniform value hashed from the document and a seed, so
every task decides for itself and a rerun repeats the same mixture. The copies
are then spread over all partitions in random order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written

_BLOCK = 256  # chances added up at a time


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(k: Column) -> Column:
    """ln k! by Stirling's series, exact to double precision; small k are counted out."""
    series = (k + 0.5) * F.log(k) - k + math.log(2 * math.pi) / 2 + 1 / (12 * k) - 1 / (360 * k * k * k) + 1 / (1260 * F.pow(k, F.lit(5)))
    return F.when(k < 16, F.get(F.array(*[F.lit(math.lgamma(i + 1)) for i in range(16)]), k.cast("int"))).otherwise(series)


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) for k = ``first``, ``first`` + 1, ...: a struct of ``first`` and the array ``cdf``.

    It covers all k whose chances double precision can tell from nothing, some 24 times the root of ``rate``.
    """
    reach = 12 * F.sqrt(rate) + 24
    first, last = F.greatest(F.floor(rate - reach), F.lit(0)), F.ceil(rate + reach)
    chances = F.transform(F.sequence(first, last), lambda k: F.exp(k * F.log(rate) - rate - _log_factorial(k.cast("double"))))

    def added(values: Column, start: Column, count: Column) -> Column:
        return F.when(count == 0, F.lit(0.0)).otherwise(F.aggregate(
            F.sequence(start, start + count - 1), F.lit(0.0), lambda total, i: total + F.get(values, i)))

    def running(values: Column) -> Column:
        # Sums of whole blocks first, so that each value only adds up its own block.
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")),
                             lambda b: added(values, F.lit(0), b * _BLOCK))
        return _with(blocks, lambda before: F.transform(
            values, lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int")) + added(values, i - i % _BLOCK, i % _BLOCK + 1)))

    return F.when(rate > 0, F.struct(first.alias("first"), _with(chances, running).alias("cdf"))).otherwise(
        F.struct(F.lit(0).cast("long").alias("first"), F.array(F.lit(1.0)).alias("cdf")))


def uniform(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def source_rates(documents: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5,
                 volume: float = 1.0) -> DataFrame:
    """Mean repetitions of each source: ``source``, ``share`` (of the mixture's characters) and ``rate``.

    ``weights`` gives the target weights; sources it leaves out get none. By
    default a source weighs its size to the power ``flatten``, which lifts
    small sources and damps large ones. The mixture is ``volume`` times as
    large as the input. Sizes are characters plus one for each document's end.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1)
    sizes = documents.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    sizes = written(sizes.select("source", "size", weight.alias("weight")), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return sizes.select("source", share.alias("share"),
                        (share * F.lit(volume * (total.size or 0)) / F.col("size")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5,
                volume: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixture: all columns of ``documents`` plus ``copy_number`` (from 1), in random order.

    Reads ``doc_id``, ``source`` and ``text``; see ``source_rates`` for the
    weights. A null source is a source of its own. Repeated rows draw the same
    number. A column already called ``copy_number`` is replaced.
    """
    rates = written(source_rates(documents, weights, flatten, volume)
                    .select("source", poisson_cdf(F.col("rate")).alias("repeats")), "source-rates")
    # Whole rows travel as one column, so their names cannot clash with those used here.
    rows = documents.drop("copy_number").select(F.struct("*").alias("row"))
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).withColumn(
        "draw", uniform(seed, F.col("row.doc_id"), F.col("row.text")))
    copies = (F.col("repeats.first") + F.size(F.filter("repeats.cdf", lambda p: p <= F.col("draw")))).cast("int")
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy_number")
    return (drawn.withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_number"))
            .withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy_number"))
