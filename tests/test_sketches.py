"""Sketch-based queries stay within their stated error bounds."""

import os

from logfold.plans import balances, words


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_heavy_hitters_bounds(spark):
    d = data("sf0.1")
    counts = {r.word: r["count"] for r in words.word_count(spark, d).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in words.heavy_hitter_words(spark, d).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[w] >= 0.0009 * n for w in got)
    assert all(abs(est - counts[w]) <= 0.0001 * n for w, est in got.items())


def test_distinct_words_exact_when_small_and_close_when_large(spark):
    small = data("odd")
    exact = words.word_count(spark, small).count()
    assert words.distinct_words_estimate(spark, small).first().distinct_words == exact
    large = data("sf0.1")
    exact = words.word_count(spark, large).count()
    est = words.distinct_words_estimate(spark, large).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_daily_active_accounts_exact_below_a_thousand(spark):
    d = data("sf0.01")
    txns = balances.ingest_transactions(spark, d)
    from pyspark.sql import functions as F

    exact = {r.day: r.n for r in txns.groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("account").alias("n")).collect()}
    got = {r.day: r.accounts for r in balances.daily_active_accounts_estimate(spark, d).collect()}
    assert got == exact
