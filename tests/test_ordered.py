"""Skew-safe ordered operators agree with plain per-key windows, with many ranges and a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logfold.operators.asof import asof_lookup
from logfold.operators.ordered import Buckets, neighbour_value, numbered, plan_buckets, running_folds


def keyed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(1, 10 * n), n):
        # One key holds about a third of all rows.
        key = "hot" if rng.random() < 0.34 else f"k{rng.randint(0, 40)}"
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        rows.append((seq, key, value))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, v long")


def test_running_folds_match_window(spark):
    df = frame(spark, keyed_rows())
    ranges = plan_buckets(df, "seq", rows_per_bucket=100, min_buckets=25)
    assert ranges.count >= 25
    got = running_folds(
        df,
        ["key"],
        ["seq"],
        ranges,
        {"n": ("count", F.col("v")), "s": ("sum", F.col("v")), "m": ("max", F.col("v"))},
    )
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "seq", "key", "v", F.count("v").over(w).alias("n"), F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m")
    )
    assert sorted(map(tuple, got.select("seq", "key", "v", "n", F.coalesce("s", F.lit(0)), "m").collect())) == sorted(
        map(tuple, want.select("seq", "key", "v", "n", F.coalesce("s", F.lit(0)), "m").collect())
    )


def test_exclusive_max_matches_window(spark):
    df = frame(spark, keyed_rows(seed=3))
    ranges = plan_buckets(df, "seq", rows_per_bucket=50, min_buckets=40)
    got = running_folds(df, ["key"], ["seq"], ranges, {"m": ("max", F.col("v"))}, inclusive=False)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("v").over(w).alias("m"))
    assert sorted(map(tuple, got.select("seq", "m").collect())) == sorted(map(tuple, want.collect()))


def test_previous_and_next_match_lag_and_lead(spark):
    df = frame(spark, keyed_rows(seed=11))
    ranges = plan_buckets(df, "seq", rows_per_bucket=60, min_buckets=30)
    prev = neighbour_value(df, ["key"], ["seq"], F.col("seq"), ranges, F.col("v"), "p")
    nxt = neighbour_value(df, ["key"], ["seq"], F.col("seq"), ranges, F.col("seq"), "n", direction="next")
    w = Window.partitionBy("key").orderBy("seq")
    want = df.select(
        "seq",
        F.lag("v").over(w).alias("p"),
        (F.row_number().over(w) > 1).alias("p_exists"),
        F.lead("seq").over(w).alias("n"),
    ).collect()
    got_prev = {r.seq: (r.p, r.p_exists) for r in prev.collect()}
    got_next = {r.seq: r.n for r in nxt.collect()}
    for r in want:
        assert got_prev[r.seq] == (r.p, r.p_exists)
        assert got_next[r.seq] == r.n


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(1, 20000), 2000)
    events, changes = [], []
    for s in seqs:
        key = "hot" if rng.random() < 0.4 else f"u{rng.randint(0, 30)}"
        if rng.random() < 0.5:
            events.append((s, key, f"e{s}"))
        else:
            changes.append((s, key, None if rng.random() < 0.2 else f"p{s}"))
    ev = spark.createDataFrame(events, "seq long, key string, value string")
    ch = spark.createDataFrame(changes, "seq long, key string, value string")
    got = asof_lookup(ev, ch, Buckets(0, 500, 40)).collect()
    by_key = {}
    for s, k, v in sorted(changes):
        by_key.setdefault(k, []).append((s, v))
    for r in got:
        earlier = [c for c in by_key.get(r.key, []) if c[0] < r.seq]
        assert r.found == bool(earlier)
        assert r.current == (earlier[-1][1] if earlier else None)
        assert r.key_known == (r.key in by_key)
    assert len(got) == len(events)


def test_plan_has_no_single_task_window_over_a_key(spark):
    df = frame(spark, keyed_rows())
    ranges = plan_buckets(df, "seq", rows_per_bucket=100)
    plan = running_folds(df, ["key"], ["seq"], ranges, {"n": ("count", F.lit(1))})._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_numbered_counts_on_over_all_ranges(spark):
    rows = keyed_rows()
    got = numbered(frame(spark, rows).repartition(7), ["key", F.desc("seq")], "place", first=5)
    assert got.columns == ["seq", "key", "v", "place"]
    want = sorted(rows, key=lambda r: (r[1], -r[0]))
    assert [tuple(r) for r in got.orderBy("place").collect()] == [(*r, i) for i, r in enumerate(want, 5)]
    assert numbered(frame(spark, []), ["seq"], "place").collect() == []
