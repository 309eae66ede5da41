"""Streaming jobs: several micro-batches, a stop and a restart give the batch result exactly once."""

import datetime as dt
import os
import random
import shutil
from collections import Counter

from pyspark.sql import functions as F

from logfold.plans import balances, colors, words
from logfold.streaming import jobs, sinks, updates

from logs import START, write_log, write_log_files


def run(queries):
    for q in queries:
        q.awaitTermination()


def staged(spark, scratch, rows, files=6, first=3):
    """Split ``rows`` over ``files`` files; put the first ``first`` in the input folder."""
    everything = os.path.join(scratch, "all")
    paths = write_log_files(spark, everything, rows, files)
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    release(source, paths[:first])
    return source, paths[first:]


def release(source, paths):
    """Copy files in, each with a later modification time: the stream takes them in seq order."""
    for p in paths:
        target = shutil.copy(p, source)
        stamp = 1_700_000_000 + int(os.path.basename(p).split("-")[1].split(".")[0]) * 60
        os.utime(target, (stamp, stamp))


def batch_dir(spark, scratch, name, rows):
    return write_log(spark, os.path.join(scratch, "batch"), name, rows)


def restart_twice(spark, job, source, rest, out, ckpt, **kw):
    run(job(spark, source, out, ckpt, name=None, max_files_per_trigger=1, **kw))
    release(source, rest)
    run(job(spark, source, out, ckpt, name=None, max_files_per_trigger=1, **kw))
    # Nothing new: a third start must not add or repeat anything.
    run(job(spark, source, out, ckpt, name=None, max_files_per_trigger=1, **kw))


def line_rows():
    rng = random.Random(1)
    vocab = ["a", "B", "c", "Δ", "", "e f"]
    rows = []
    for i in range(60):
        value = None if i % 17 == 0 else " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 6)))
        rows.append((i + 1, None, value))
    return rows


def test_word_count_stream_resumes(spark, scratch):
    rows = line_rows()
    source, rest = staged(spark, scratch, rows)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    restart_twice(spark, jobs.run_word_count_stream, source, rest, out, ckpt)
    got = sorted(map(tuple, jobs.final_word_counts(spark, out).collect()))
    want = sorted(map(tuple, words.word_count(spark, batch_dir(spark, scratch, "line_log", rows)).collect()))
    assert got == want
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == sum(1 for r in rows if r[2] is None)


def test_word_update_stream_never_coalesces(spark, scratch):
    rows = line_rows()
    source, rest = staged(spark, scratch, rows)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    restart_twice(spark, jobs.run_word_update_stream, source, rest, out, ckpt)
    got = sorted(map(tuple, sinks.read_output(spark, f"{out}/word-count-output").drop(sinks.BATCH).collect()))
    want = sorted(map(tuple, words.word_count_updates(spark, batch_dir(spark, scratch, "line_log", rows)).collect()))
    assert got == want


def vote_rows():
    rng = random.Random(2)
    users = ["ann", "Bob", "cid", "dee"]
    colors_ = ["red", "Blue", "green", "black"]
    rows = []
    for i in range(80):
        value = f"{rng.choice(users)},{rng.choice(colors_)}" if i % 13 else "bad"
        rows.append((i + 1, None, value))
    return rows


def test_color_streams_resume(spark, scratch):
    rows = vote_rows()
    source, rest = staged(spark, scratch, rows, files=8, first=4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    restart_twice(spark, jobs.run_color_count_stream, source, rest, out, ckpt)
    want_dir = batch_dir(spark, scratch, "vote_log", rows)
    assert sorted(map(tuple, jobs.final_color_counts(spark, out).collect())) == sorted(
        map(tuple, colors.color_counts(spark, want_dir).collect())
    )

    source2, rest2 = staged(spark, os.path.join(scratch, "second"), rows, files=8, first=4)
    out2, ckpt2 = os.path.join(scratch, "out2"), os.path.join(scratch, "ckpt2")
    restart_twice(spark, jobs.run_color_update_stream, source2, rest2, out2, ckpt2)
    got = sorted(map(tuple, sinks.read_output(spark, f"{out2}/favorite-color-output").drop(sinks.BATCH).collect()))
    assert got == sorted(map(tuple, colors.color_count_updates(spark, want_dir).collect()))


def test_update_streams_correct_themselves_after_late_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(updates.update_writer, "__defaults__", (2,))  # store a summary every second batch
    cases = [
        ("line_log", line_rows(), jobs.run_word_update_stream, "word-count-output", jobs.WORD_UPDATES, words.word_count_updates),
        ("vote_log", vote_rows(), jobs.run_color_update_stream, "favorite-color-output", jobs.COLOR_UPDATES, colors.color_count_updates),
        ("txn_log", txn_rows(), jobs.run_balance_update_stream, "account-balances", jobs.BALANCE_UPDATES, balances.account_balance_updates),
    ]
    for name, rows, job, log, schema, batch in cases:
        want = sorted(map(tuple, batch(spark, batch_dir(spark, scratch, name, rows)).collect()))
        # A few records come batches later than their place, and one comes again.
        late = [rows[3], rows[20], rows[-12]]
        again = [rows[4]] if name == "txn_log" else []
        order = [r for r in rows if r not in late]
        order = order[:30] + [late[0]] + order[30:50] + late[1:] + again + order[50:]
        source, _ = staged(spark, os.path.join(scratch, "late", name), order, files=7, first=7)
        out = os.path.join(scratch, "late_out", name)
        run(job(spark, source, out, f"{out}_checkpoint", name=None, max_files_per_trigger=1))
        assert os.path.isdir(f"{out}/_summaries")
        assert sorted(map(tuple, updates.final_updates(spark, f"{out}/{log}", schema).collect())) == want, name


def test_final_updates_of_one_batch_stay_spread_over_tasks(spark, scratch):
    log = f"{scratch}/log"
    sinks.write_batch(spark.range(4000).select(F.col("id").alias("seq")).repartition(4), log, 0)
    sinks.write_batch(spark.range(3990, 4010).select(F.col("id").alias("seq")), log, 1)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        final = updates.final_updates(spark, log, "seq bigint").select("seq", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(row.seq for row in final) == list(range(4010))
    assert max(Counter(row.task for row in final).values()) < 3000


def txn_rows():
    rng = random.Random(3)
    rows = []
    for i in range(90):
        account = rng.choice(["A", "B", "C"])
        value = '{"amount":%d,"time":"2024-01-0%dT0%d:00:00Z"}' % (rng.randint(-9, 9), rng.randint(1, 3), rng.randint(0, 9))
        if i % 11 == 0:
            value = "{broken"
        produced = START + dt.timedelta(minutes=i)
        rows.append((i + 1, account, value, produced))
        if i % 10 == 0:
            rows.append((i + 1, account, value, produced))  # stored twice under one seq
    return rows


def test_balance_streams_apply_each_record_once(spark, scratch):
    rows = txn_rows()
    want_dir = batch_dir(spark, scratch, "txn_log", rows)
    source, rest = staged(spark, scratch, rows, files=6, first=3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    restart_twice(spark, jobs.run_account_balance_stream, source, rest, out, ckpt)
    assert sorted(map(tuple, jobs.final_balances(spark, out).collect())) == sorted(
        map(tuple, balances.account_balances(spark, want_dir).collect())
    )

    source2, rest2 = staged(spark, os.path.join(scratch, "second"), rows, files=6, first=3)
    out2, ckpt2 = os.path.join(scratch, "out2"), os.path.join(scratch, "ckpt2")
    restart_twice(spark, jobs.run_balance_update_stream, source2, rest2, out2, ckpt2)
    # A record stored twice may come in two batches: the second states its update again.
    got = sorted(map(tuple, updates.final_updates(spark, f"{out2}/account-balances", jobs.BALANCE_UPDATES).collect()))
    assert got == sorted(map(tuple, balances.account_balance_updates(spark, want_dir).collect()))

    source3, rest3 = staged(spark, os.path.join(scratch, "third"), rows, files=6, first=3)
    out3, ckpt3 = os.path.join(scratch, "out3"), os.path.join(scratch, "ckpt3")
    restart_twice(spark, jobs.run_hourly_volume_stream, source3, rest3, out3, ckpt3)
    got = sorted(map(tuple, jobs.final_hourly_volume(spark, out3).collect()))
    want = sorted(map(tuple, balances.hourly_volume(balances.ingest_transactions(spark, want_dir)).collect()))
    assert got == want


def test_enrichment_stream_matches_batch_when_batches_follow_seq(spark, scratch):
    from test_enrichment import EVENTS, LEFT

    purchases = [(s, k, v) for s, side, k, v in EVENTS if side == "purchase"]
    profile_rows = [(s, k, v) for s, side, k, v in EVENTS if side == "user"]
    pdir, udir = os.path.join(scratch, "purchases"), os.path.join(scratch, "users")
    write_log_files(spark, pdir, purchases, 1)
    write_log_files(spark, udir, profile_rows, 1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run(jobs.run_enrichment_stream(spark, pdir, out, ckpt, purchase_name=None, profile_name=None, profile_source=udir))
    run(jobs.run_enrichment_stream(spark, pdir, out, ckpt, purchase_name=None, profile_name=None, profile_source=udir))
    left = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-left-join").collect()))
    assert left == LEFT
    inner = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-join").collect()))
    assert inner == [r for r in LEFT if not r[2].endswith("UserInfo=null")]


def test_enrichment_stream_over_one_folder_in_many_batches(spark, scratch):
    from test_enrichment import EVENTS, LEFT

    from logs import write_log_files

    # Each file holds one record; purchases and profile changes alternate in seq order.
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for n, (s, side, k, v) in enumerate(EVENTS):
        name = "profile_log" if side == "user" else "purchase_log"
        (path,) = write_log_files(spark, os.path.join(scratch, f"f{n}"), [(s, k, v)], 1)
        target = shutil.copy(path, os.path.join(folder, f"{name}-{n:02d}.parquet"))
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run(jobs.run_enrichment_stream(spark, folder, out, ckpt, max_files_per_trigger=2))
    left = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-left-join").collect()))
    assert left == LEFT
    batches = sinks.read_output(spark, f"{out}/user-purchases-left-join").select(sinks.BATCH).distinct().count()
    assert batches > 1


def test_enrichment_stream_in_any_order_of_arrival(spark, scratch):
    from test_enrichment import EVENTS, LEFT

    # Purchases arrive first; their users' profiles follow, the latest before the earlier ones.
    purchases = [e for e in EVENTS if e[1] != "user"]
    changes = sorted((e for e in EVENTS if e[1] == "user"), reverse=True)
    half = len(changes) // 2
    folder, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(folder)
    for n, (name, events) in enumerate(
        [("purchase_log", purchases), ("profile_log", changes[:half]), ("profile_log", changes[half:])]
    ):
        (path,) = write_log_files(spark, os.path.join(scratch, f"f{n}"), [(s, k, v) for s, _, k, v in events], 1)
        shutil.copy(path, os.path.join(folder, f"{name}-{n}.parquet"))
        run(jobs.run_enrichment_stream(spark, folder, out, ckpt))
    left = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-left-join").collect()))
    assert left == LEFT
    inner = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-join").collect()))
    assert inner == [r for r in LEFT if not r[2].endswith("UserInfo=null")]


def test_profiles_that_both_logs_have_passed_leave_the_state(spark, scratch):
    step = 10**9
    users = [(step * n, "u", None if n == 9 else f"p{n}") for n in range(1, 10)]
    bought = [(step * n + 1, "u", f"b{n}") for n in range(1, 10)]
    folder, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(folder)
    for n in range(0, 9, 3):
        for name, rows in (("profile_log", users), ("purchase_log", bought)):
            (path,) = write_log_files(spark, os.path.join(scratch, f"{name}{n}"), rows[n : n + 3], 1)
            shutil.copy(path, os.path.join(folder, f"{name}-{n}.parquet"))
        run(jobs.run_enrichment_stream(spark, folder, out, ckpt, lateness=0))
    got = sorted(map(tuple, jobs.final_enrichment(spark, f"{out}/user-purchases-left-join").collect()))
    assert [text for _, _, text in got] == [f"Purchase=b{n},UserInfo=[p{n}]" for n in range(1, 9)] + ["Purchase=b9,UserInfo=null"]
    (kept,) = spark.read.format("statestore").load(f"{ckpt}/enrichment").select("value.groupState.*").collect()
    # The last batch knew that both logs had reached the sixth record.
    assert kept.versions == ["p6", "p7", "p8", None] and kept.purchases == ["b6", "b7", "b8", "b9"]
