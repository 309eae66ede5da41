"""Every query with a SQL statement of its result agrees with DuckDB on the shared tables.

The ``odd`` data set adds nulls, repeated rows and repeated keys; ``sf0.01`` is
the regular data at a small scale.
"""

import pytest

from logfold.plans import balances, colors, enrichment, erasure, profiles, quality, transaction_review, words
from logfold.streaming import jobs as streaming

from compare import data_dir, diff, duckdb_rows, normalized, spark_rows

CASES = {
    "line_tokens": (words.line_tokens, words.LINE_TOKENS_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_updates": (words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "word_counts_by_day": (words.word_counts_by_day, words.WORD_COUNTS_BY_DAY_SQL),
    "export_word_counts": (words.export_word_counts, words.EXPORT_WORD_COUNTS_SQL),
    "word_count_upsert": (words.word_count_upsert, words.WORD_COUNT_SQL),
    "distinct_words_estimate": (words.distinct_words_estimate, words.DISTINCT_WORDS_SQL),
    "word_count_stream": (streaming.word_count_stream, words.WORD_COUNT_SQL),
    "word_update_stream": (streaming.word_update_stream, words.WORD_COUNT_UPDATES_SQL),
    "staged_votes": (colors.staged_votes, colors.STAGED_VOTES_SQL),
    "vote_rejects": (colors.vote_rejects, colors.VOTE_REJECTS_SQL),
    "current_votes": (colors.current_votes, colors.CURRENT_VOTES_SQL),
    "color_counts": (colors.color_counts, colors.COLOR_COUNTS_SQL),
    "color_counts_as_of": (colors.color_counts_as_of, colors.COLOR_COUNTS_AS_OF_SQL),
    "vote_deltas": (colors.vote_deltas, colors.VOTE_DELTAS_SQL),
    "color_count_updates": (colors.color_count_updates, colors.COLOR_COUNT_UPDATES_SQL),
    "vote_transitions": (colors.vote_transitions, colors.VOTE_TRANSITIONS_SQL),
    "export_color_counts": (colors.export_color_counts, colors.EXPORT_COLOR_COUNTS_SQL),
    "color_count_stream": (streaming.color_count_stream, colors.COLOR_COUNTS_SQL),
    "color_update_stream": (streaming.color_update_stream, colors.COLOR_COUNT_UPDATES_SQL),
    "staged_vote_stream": (streaming.staged_vote_stream, colors.STAGED_VOTE_CHANGES_SQL),
    "ingest_transactions": (balances.ingest_transactions, balances.INGEST_TRANSACTIONS_SQL),
    "transaction_rejects": (balances.transaction_rejects, balances.TRANSACTION_REJECTS_SQL),
    "account_balances": (balances.account_balances, balances.ACCOUNT_BALANCES_SQL),
    "account_balance_updates": (balances.account_balance_updates, balances.ACCOUNT_BALANCE_UPDATES_SQL),
    "balances_as_of": (balances.balances_as_of, balances.BALANCES_AS_OF_SQL),
    "daily_balances": (balances.daily_balances, balances.DAILY_BALANCES_SQL),
    "late_transactions": (balances.late_transactions, balances.LATE_TRANSACTIONS_SQL),
    "producer_duplicate_transactions": (
        balances.producer_duplicate_transactions,
        balances.PRODUCER_DUPLICATE_TRANSACTIONS_SQL,
    ),
    "name_mismatch_accounts": (balances.name_mismatch_accounts, balances.NAME_MISMATCH_ACCOUNTS_SQL),
    "export_balances": (balances.export_balances, balances.EXPORT_BALANCES_SQL),
    "balance_upsert": (balances.balance_upsert, balances.ACCOUNT_BALANCES_SQL),
    "transaction_sessions": (balances.transaction_sessions, balances.TRANSACTION_SESSIONS_SQL),
    "top_accounts": (balances.top_accounts, balances.TOP_ACCOUNTS_SQL),
    "txn_field_profile": (balances.txn_field_profile, balances.TXN_FIELD_PROFILE_SQL),
    "replayed_txn_rows": (balances.replayed_txn_rows, balances.REPLAYED_TXN_ROWS_SQL),
    "daily_active_accounts_estimate": (balances.daily_active_accounts_estimate, balances.DAILY_ACTIVE_ACCOUNTS_SQL),
    "account_balance_stream": (streaming.account_balance_stream, balances.ACCOUNT_BALANCES_SQL),
    "balance_update_stream": (streaming.balance_update_stream, balances.ACCOUNT_BALANCE_UPDATES_SQL),
    "hourly_transaction_volume": (streaming.hourly_transaction_volume, balances.HOURLY_TRANSACTION_VOLUME_SQL),
    "erase_deleted_users": (erasure.erase_deleted_users, erasure.ERASE_DELETED_USERS_SQL),
    "overdrafts": (transaction_review.overdrafts, transaction_review.OVERDRAFTS_SQL),
    "watermark_sizing": (transaction_review.watermark_sizing, transaction_review.WATERMARK_SIZING_SQL),
    "repair_rejected_transactions": (
        transaction_review.repair_rejected_transactions,
        transaction_review.REPAIR_REJECTED_TRANSACTIONS_SQL,
    ),
    "live_profiles": (profiles.live_profiles, profiles.LIVE_PROFILES_SQL),
    "profiles_as_of": (profiles.profiles_as_of, profiles.PROFILES_AS_OF_SQL),
    "live_profiles_merge": (profiles.live_profiles_merge, profiles.LIVE_PROFILES_SQL),
    "compact_profiles": (profiles.compact_profiles, profiles.COMPACT_PROFILES_SQL),
    "profile_history": (profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    "profile_deltas": (profiles.profile_deltas, profiles.PROFILE_DELTAS_SQL),
    "profile_churn": (profiles.profile_churn, profiles.PROFILE_CHURN_SQL),
    "purchase_retries": (profiles.purchase_retries, profiles.PURCHASE_RETRIES_SQL),
    "enriched_purchases_left": (enrichment.enriched_purchases_left, enrichment.ENRICHED_PURCHASES_LEFT_SQL),
    "enriched_purchases_inner": (enrichment.enriched_purchases_inner, enrichment.ENRICHED_PURCHASES_INNER_SQL),
    "enrichment_outcomes": (enrichment.enrichment_outcomes, enrichment.ENRICHMENT_OUTCOMES_SQL),
    "current_profile_join": (enrichment.current_profile_join, enrichment.CURRENT_PROFILE_JOIN_SQL),
    "current_profile_left_join": (enrichment.current_profile_left_join, enrichment.CURRENT_PROFILE_LEFT_JOIN_SQL),
    "stale_enrichments": (enrichment.stale_enrichments, enrichment.STALE_ENRICHMENTS_SQL),
    "purchase_counts_by_user": (enrichment.purchase_counts_by_user, enrichment.PURCHASE_COUNTS_BY_USER_SQL),
    "enrichment_stream": (streaming.enrichment_stream, enrichment.ENRICHED_PURCHASES_LEFT_SQL),
    "dropped_record_summary": (quality.dropped_record_summary, quality.DROPPED_RECORD_SUMMARY_SQL),
    "dropped_records_by_hour": (quality.dropped_records_by_hour, quality.DROPPED_RECORDS_BY_HOUR_SQL),
}


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data):
    query, sql = CASES[name]
    folder = data_dir(data)
    got_cols, got = spark_rows(query(spark, folder))
    want_cols, want = duckdb_rows(sql, folder)
    assert got_cols == want_cols
    a, b = normalized(got), normalized(want)
    assert a == b, diff(a, b)
