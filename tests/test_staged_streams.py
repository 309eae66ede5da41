"""Streams joined by a durable log, and publishing again after a failure: nothing is lost or repeated."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from logfold.plans import balances, colors
from logfold.sources.topics import read_once
from logfold.streaming import jobs, sinks

from test_streaming import batch_dir, release, run, staged


def vote_rows(n=240):
    r = random.Random(8)
    votes = [f"u{r.randrange(9)},{r.choice(['red', 'GREEN', 'blue', 'black'])}" for _ in range(n)]
    return [(seq, None, r.choice([None, "bad,"]) if seq % 29 == 0 else vote) for seq, vote in enumerate(votes, 1)]


def test_either_job_may_stop_and_fail_between_its_outputs(spark, scratch, monkeypatch):
    rows = vote_rows()
    source, rest = staged(spark, scratch, rows, files=8, first=3)
    log, out = f"{scratch}/log", f"{scratch}/out"
    first = lambda: run(jobs.run_vote_staging_stream(spark, source, log, f"{scratch}/c1", name=None, max_files_per_trigger=1))
    second = lambda: run(jobs.run_staged_color_stream(spark, f"{log}/favorite-color-intermediary", out, f"{scratch}/c2", 1))
    first()
    second()
    release(source, rest[:3])
    first()
    write = sinks.write_batch

    def fail_at_counts(df, path, batch_id):
        if path.endswith("color-counts") and batch_id == 4:
            raise RuntimeError("stopped between two outputs")
        write(df, path, batch_id)

    monkeypatch.setattr(sinks, "write_batch", fail_at_counts)
    with pytest.raises(StreamingQueryException):
        second()
    monkeypatch.setattr(sinks, "write_batch", write)
    release(source, rest[3:])
    first()
    second()
    second()

    votes = batch_dir(spark, scratch, "vote_log", rows)
    changes = sinks.read_output(spark, f"{out}/vote-changes", jobs.VOTE_CHANGES).collect()
    last, want = {}, []
    for seq, user, color in sorted(map(tuple, colors.staged_votes(spark, votes).collect())):
        want.append((seq, user, last.get(user), color))
        last[user] = color
    assert sorted((r.seq, r.user, r.old_color, r.new_color) for r in changes) == want
    counts = dict(map(tuple, jobs.staged_color_counts(spark, out).collect()))
    assert counts == dict(map(tuple, colors.color_counts(spark, votes).collect()))
    assert spark.read.parquet(f"{log}/rejects").count() == sum(v in (None, "bad,") for *_, v in rows)


def test_a_batch_published_again_is_read_once(spark, scratch):
    r = random.Random(9)
    made_up = [json.dumps({"amount": r.randrange(-9, 9), "time": "2026-03-01T00:00:00Z"}) for _ in range(90)]
    rows = [(seq, f"A{r.randrange(4)}", "oops" if seq % 17 == 0 else value) for seq, value in enumerate(made_up, 1)]
    source, rest = staged(spark, scratch, rows, files=4, first=2)
    topic, calls = os.path.join(scratch, "topic"), []

    def publish(records):
        records.write.mode("append").parquet(topic)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing")

    start = lambda: run(
        jobs.run_balance_update_stream(
            spark, source, f"{scratch}/out", f"{scratch}/check", name=None, max_files_per_trigger=1, publish=publish
        )
    )
    with pytest.raises(StreamingQueryException):
        start()
    release(source, rest)
    start()
    want = balances.account_balance_updates(spark, batch_dir(spark, scratch, "txn_log", rows)).collect()
    assert spark.read.parquet(topic).count() > len(want) and len(calls) == 5
    got = read_once(spark.read.parquet(topic)).collect()
    text = lambda r: f'{{"transactionCount":{r.transaction_count},"balance":{r.balance},"lastUpdated":"2026-03-01T00:00:00Z"}}'
    assert sorted((r.key, r.value) for r in got) == sorted((r.account, text(r)) for r in want)
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == 5
