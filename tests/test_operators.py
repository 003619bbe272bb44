"""Operators against brute-force versions on small made-up rows with NULLs and ties."""

import random
from datetime import date, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from costgrid.operators import asof_lookup, latest_per_key, rank_newest_first
from costgrid.operators.ranking import in_global_order


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        g = rnd.choice([None, 1, 2, 2, 2, 3])
        day = None if rnd.random() < 0.1 else date(2020, 1, 1) + timedelta(days=rnd.randint(0, 20))
        tie = None if rnd.random() < 0.1 else rnd.randint(1, 30)
        out.append((g, day, tie, rnd.randint(0, 10**6)))
    return out


def test_rank_newest_first_equals_window(spark):
    df = spark.createDataFrame(_rows(), "g INT, d DATE, t INT, v INT")
    ranked = rank_newest_first(df, "g", "d", "t")
    w = Window.partitionBy("g").orderBy(F.col("d").desc_nulls_first(), F.col("t").desc_nulls_last())
    brute = df.withColumn("rn", F.row_number().over(w))
    # Equal (g, d, t) rows may swap positions; compare positions per (g, d, t).
    def key_sets(frame):
        out = {}
        for r in frame.select("g", "d", "t", "rn").collect():
            out.setdefault((r.g, r.d, r.t), []).append(r.rn)
        return {k: sorted(v) for k, v in out.items()}
    assert key_sets(ranked) == key_sets(brute)
    assert ranked.count() == df.count()


def test_ranks_of_a_group_of_any_size_span_several_tasks(spark):
    # A third of all rows share group, day and tie-break, another third is undated.
    rows = [(1, date(2020, 5, 1), 7)] * 1000 + [(1, None, i % 50) for i in range(1000)] + [
        (i % 40, date(2020, 1, 1) + timedelta(days=i % 9), i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g INT, d DATE, t INT")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # so few rows would share one partition otherwise
    try:
        spread = in_global_order(df, F.col("g"), F.col("d").desc_nulls_first(), F.col("t").desc()).groupBy("_range").agg(
            F.count_if(F.col("d") == date(2020, 5, 1)).alias("tied"), F.count_if(F.col("d").isNull()).alias("undated")).collect()
        ranked = rank_newest_first(df, "g", "d", "t").collect()
    finally:
        spark.conf.set(name, before)
    assert sum(r.tied > 0 for r in spread) > 1 and sum(r.undated > 0 for r in spread) > 1
    w = Window.partitionBy("g").orderBy(F.col("d").desc_nulls_first(), F.col("t").desc_nulls_last())
    assert sorted(map(str, ranked)) == sorted(map(str, df.withColumn("rn", F.row_number().over(w)).collect()))


def test_latest_per_key_equals_rank_one(spark):
    df = spark.createDataFrame(_rows(11), "g INT, d DATE, t INT, v INT")
    got = {(r.g, r.t) for r in latest_per_key(df, ["g"], "d", "t", ["t"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("d").desc_nulls_first(), F.col("t").desc_nulls_last())
    want = {(r.g, r.t) for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1").collect()}
    assert got == want


def test_asof_lookup_equals_brute_force(spark):
    rnd = random.Random(3)
    values = {}
    for s in ["EUR", "GBP"]:
        for k in range(60):
            if rnd.random() < 0.6:
                values[(s, date(2020, 1, 1) + timedelta(days=k))] = rnd.random() + 0.5
    queries = [(rnd.choice(["EUR", "GBP", "XYZ"]), date(2019, 12, 25) + timedelta(days=rnd.randint(0, 70)))
               for _ in range(200)]
    vdf = spark.createDataFrame([(s, d, v) for (s, d), v in values.items()], "s STRING, d DATE, v DOUBLE")
    qdf = spark.createDataFrame(queries, "s STRING, d DATE")
    got = {(r.s, r.d): (r.value_date, r.asof_value) for r in asof_lookup(qdf, vdf, "s", "d", "v").collect()}
    for s, d in set(queries):
        cands = [k for k in values if k[0] == s and k[1] <= d]
        best = max(cands, key=lambda k: k[1]) if cands else None
        want = (best[1], values[best]) if best else (None, None)
        assert got[(s, d)] == want
