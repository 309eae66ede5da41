"""Physical plans of the batch jobs: JVM-only, no all-pairs joins, pushed filters, pruned scans."""

import os

import pytest

from logfold.plans import balances, colors, enrichment, profiles, quality, words

BATCH_QUERIES = {
    "word_count": words.word_count,
    "word_count_updates": words.word_count_updates,
    "top_words": words.top_words,
    "heavy_hitter_words": words.heavy_hitter_words,
    "color_counts": colors.color_counts,
    "color_count_updates": colors.color_count_updates,
    "vote_transitions": colors.vote_transitions,
    "account_balances": balances.account_balances,
    "account_balance_updates": balances.account_balance_updates,
    "late_transactions": balances.late_transactions,
    "daily_balances": balances.daily_balances,
    "txn_field_profile": balances.txn_field_profile,
    "live_profiles": profiles.live_profiles,
    "profile_history": profiles.profile_history,
    "enriched_purchases_left": enrichment.enriched_purchases_left,
    "current_profile_left_join": enrichment.current_profile_left_join,
    "dropped_record_summary": quality.dropped_record_summary,
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_plan_stays_in_the_jvm_without_all_pairs(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_of(BATCH_QUERIES[name](spark, d))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_of(enrichment.enriched_purchases_left(spark, d))
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in plan
    counts = plan_of(words.word_count(spark, d))
    assert "ReadSchema: struct<value:string>" in counts
    staged = plan_of(colors.staged_votes(spark, d))
    assert "produced_at" not in staged.split("ReadSchema")[1].split("\n")[0]
