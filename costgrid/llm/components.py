"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has two columns of one integer type. Each round hands every node
    the smallest root among its neighbours and then that root's own root, so
    distances halve and even long chains settle in few rounds. Minima are
    combined before each shuffle, and the joins read written tables on both
    sides, which lets adaptive execution split a node with very many links.
    An empty table gives an empty result.
    """
    a, b = links.columns
    both = written(
        links.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .union(links.select(F.col(b), F.col(a))).distinct(), "links")
    roots = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots")
    while True:
        heard = both.join(roots.withColumnRenamed("node", "other"), "other").select(
            "node", "root", F.lit(None).cast("long").alias("had"))
        own = roots.select("node", "root", F.col("root").alias("had"))
        nearer = heard.union(own).groupBy("node").agg(F.min("root").alias("near"), F.max("had").alias("had"))
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        step = written(nearer.join(jump, "near").select(
            "node", F.least("near", "far").alias("root"), "had"), "roots")
        roots = step.select("node", "root")
        if step.where("root != had").isEmpty():
            return roots
