"""Overdrafts, lateness and repairs against plain loops, with many ranges and a hot account."""

import random

from logfold.plans import balances, transaction_review as review

from logs import write_log


def record(amount, time='"2024-01-01T00:00:00Z"'):
    return f'{{"amount":{amount},"time":{time},"name":"N"}}'


def test_overdrafts_match_a_loop(spark, monkeypatch):
    monkeypatch.setattr(review, "TXNS_PER_RANGE", 50)
    r = random.Random(2)
    totals, updates = {}, []
    for seq in range(1, 1500):
        account = "hot" if r.random() < 0.6 else f"a{r.randrange(9)}"
        totals[account] = totals.get(account, 0) + r.randrange(-4, 5)
        updates.append((seq, account, totals[account]))
    want, open_ = [], {}
    for seq, account, balance in updates:
        if balance < 0:
            run = open_.setdefault(account, [account, seq, None, 0, balance])
            run[3:] = run[3] + 1, min(run[4], balance)
        elif account in open_:
            want.append([*open_.pop(account)[:2], seq, 0, 0])
            want[-1][3:] = last[account]
        last = {a: run[3:] for a, run in open_.items()}
    want += open_.values()
    got = review.overdraft_periods(spark.createDataFrame(updates, "seq long, account string, balance long"))
    got = got.select("account", "from_seq", "to_seq", "transactions", "lowest_balance")
    assert sorted(map(list, got.collect()), key=repr) == sorted(want, key=repr)


def test_lateness_matches_a_loop(spark, monkeypatch):
    monkeypatch.setattr(review, "TXNS_PER_RANGE", 50)
    r = random.Random(3)
    hour = 3_600_000
    rows = [(seq, r.randrange(9), seq * 60_000 - r.choice([0, 0, hour, r.randrange(9 * hour)])) for seq in range(1, 900)]
    want, newest = {}, None
    for _, amount, ms in rows:
        hours = 0 if newest is None else max(0, newest - ms) // hour
        n, total = want.get(hours, (0, 0))
        want[hours] = n + 1, total + amount
        newest = ms if newest is None else max(newest, ms)
    r.shuffle(rows)
    txns = spark.createDataFrame(rows, "seq long, amount long, ms long").selectExpr("seq", "amount", "timestamp_millis(ms) event_time")
    assert {row[0]: tuple(row[1:]) for row in review.hours_behind(txns).collect()} == want


TIMES = {
    '"2026-03-04T10:00:00+01:00"': "2026-03-04 09:00:00",
    '"2026-03-04 10:00:00.1239Z"': "2026-03-04 10:00:00.123000",
    '"2026-03-04T10:00:00-18:00"': "2026-03-05 04:00:00",
    "1500": "1970-01-01 00:00:01.500000",
    '"2026-03-04T10:00:00+18:01"': None,
    '"2026-03-04T10:00:00"': None,
    '"2026-02-30 10:00:00Z"': None,
    '"2026-03-04"': None,
    "1500.5": None,
    "-1": None,
    "null": None,
}


def test_repairs_move_each_record_once(spark, scratch):
    rows = [(n, "A", record(n, time)) for n, time in enumerate(TIMES)] + [(50, "A", record(1)), (51, "A", "oops")]
    write_log(spark, scratch, "txn_log", rows)
    balances.publish_balances(spark, f"{scratch}/txn_log.parquet", f"{scratch}/out")
    for _ in range(2):
        review.publish_repairs(spark, f"{scratch}/out")
        repaired = spark.read.parquet(f"{scratch}/out/repaired").collect()
        assert {r.seq: str(r.event_time) for r in repaired} == {n: t for n, t in enumerate(TIMES.values()) if t}
        assert all((r.account, r.amount, r.name) == ("A", r.seq, "N") for r in repaired)
        left = {r.seq for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
        assert left == {n for n, t in enumerate(TIMES.values()) if not t} | {51}
