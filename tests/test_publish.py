"""Batch publishing jobs write their quarantine, tables and output logs."""

import os

from logfold.plans import balances, colors, enrichment, profiles, words

from test_enrichment import EVENTS, LEFT
from logs import write_log


def test_publish_word_and_color_counts(spark, scratch):
    write_log(spark, scratch, "line_log", [(1, None, "a b a"), (2, None, None)])
    write_log(spark, scratch, "vote_log", [(1, None, "ann,red"), (2, None, "bob,"), (3, None, "ann,blue")])
    words.publish_word_counts(spark, f"{scratch}/line_log.parquet", f"{scratch}/words")
    out = {r.key: int.from_bytes(bytes(r.value), "big") for r in spark.read.parquet(f"{scratch}/words/word-count-output").collect()}
    assert out == {"a": 2, "b": 1}
    assert spark.read.parquet(f"{scratch}/words/rejects").count() == 1
    colors.publish_color_counts(spark, f"{scratch}/vote_log.parquet", f"{scratch}/colors")
    out = {r.key: int.from_bytes(bytes(r.value), "big") for r in spark.read.parquet(f"{scratch}/colors/favorite-color-output").collect()}
    assert out == {"red": 0, "blue": 1}
    staged = spark.read.parquet(f"{scratch}/colors/favorite-color-intermediary")
    assert sorted((r.user, r.color) for r in staged.collect()) == [("ann", "blue"), ("ann", "red")]


def test_publish_balances_and_enrichment(spark, scratch):
    write_log(spark, scratch, "txn_log", [(1, "A", '{"amount":5,"time":"2024-01-01T00:00:00Z"}'), (2, "A", "oops")])
    balances.publish_balances(spark, f"{scratch}/txn_log.parquet", f"{scratch}/bal")
    (row,) = spark.read.parquet(f"{scratch}/bal/account-balances").collect()
    assert row.value == '{"transactionCount":1,"balance":5,"lastUpdated":"2024-01-01T00:00:00Z"}'
    assert [r.reason for r in spark.read.parquet(f"{scratch}/bal/rejects").collect()] == ["bad_json"]
    write_log(spark, scratch, "profile_log", [(s, k, v) for s, side, k, v in EVENTS if side == "user"])
    write_log(spark, scratch, "purchase_log", [(s, k, v) for s, side, k, v in EVENTS if side == "purchase"])
    enrichment.publish_enrichment(
        spark, f"{scratch}/purchase_log.parquet", f"{scratch}/profile_log.parquet", f"{scratch}/enr"
    )
    left = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/enr/user-purchases-left-join").drop("_batch").collect())
    assert left == LEFT
    assert spark.read.parquet(f"{scratch}/enr/user-purchases-join").count() == 3


def test_published_logs_read_back_equal_to_their_queries(spark, scratch):
    write_log(spark, scratch, "line_log", [(1, None, "a b a"), (2, None, "b")])
    write_log(spark, scratch, "vote_log", [(1, None, "ann,red"), (2, None, "ann,blue"), (3, None, "bob,")])
    made_up = [(n, "A", '{"amount":5,"time":"2024-01-01T00:00:00Z"}') for n in (1, 2)]
    write_log(spark, scratch, "txn_log", [*made_up, (3, "A", "oops")])
    write_log(spark, scratch, "profile_log", [(1, "u", "x"), (2, "v", "y"), (3, "u", None)])
    jobs = [
        (words.publish_word_count_updates, "line_log", "updates/word-count-output", words.word_count_updates),
        (colors.publish_color_count_updates, "vote_log", "updates/favorite-color-output", colors.color_count_updates),
        (balances.publish_balance_updates, "txn_log", "updates/account-balances", balances.account_balance_updates),
        (profiles.publish_profiles, "profile_log", "compacted-profiles", profiles.compact_profiles),
        (profiles.publish_profiles, "profile_log", "live_profiles", profiles.live_profiles),
    ]
    for publish, log, written, query in jobs:
        publish(spark, f"{scratch}/{log}.parquet", f"{scratch}/out")
        got = sorted(map(repr, spark.read.parquet(f"{scratch}/out/{written}").collect()))
        assert got and got == sorted(map(repr, query(spark, scratch).collect()))
    assert spark.read.parquet(f"{scratch}/out/updates/favorite-color-intermediary").count() == 2
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/updates/vote-rejects").collect()] == [3]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/updates/balance-rejects").collect()] == ["bad_json"]


def test_command_line_runs_a_stream(spark, scratch):
    from logfold.__main__ import main
    from logs import write_log_files

    write_log_files(spark, f"{scratch}/in", [(1, None, "x y"), (2, None, "x")], 2)
    main(["word-count-stream", "--input", f"{scratch}/in", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"])
    from logfold.streaming.jobs import final_word_counts

    assert sorted(map(tuple, final_word_counts(spark, f"{scratch}/out").collect())) == [("x", 2), ("y", 1)]
    assert os.path.isdir(f"{scratch}/ck/counts")


def test_command_line_enrichment_from_one_folder(spark, scratch):
    from logfold.__main__ import main
    from logfold.streaming import sinks

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["enrichment-stream", "--input", d, "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"])
    got = sinks.read_output(spark, f"{scratch}/out/user-purchases-left-join").drop(sinks.BATCH)
    want = enrichment.enriched_purchases_left(spark, d)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
