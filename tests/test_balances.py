"""Account balances: golden fold, lenient amounts, strict times, rejects and encodings."""

import datetime as dt
import json

import pytest

from logfold.plans import balances

from logs import write_log

UTC = dt.timezone.utc


def txn(name, amount, time, **extra):
    body = {"name": name, "amount": amount, "time": time, **extra}
    return json.dumps(body)


def txn_dir(spark, scratch, rows):
    return write_log(spark, scratch, "txn_log", rows)


def as_utc(ts):
    return ts.replace(tzinfo=None)


def test_two_transactions_fold_in_order(spark, scratch):
    d = txn_dir(
        spark,
        scratch,
        [
            (1, "AC01", txn("Ann Lee", 100, "2024-01-01T00:00:00Z")),
            (2, "AC01", txn("Ann Lee", 150, "2024-01-01T00:00:00.120Z")),
        ],
    )
    got = [
        (r.seq, r.transaction_count, r.balance, r.last_updated)
        for r in balances.account_balance_updates(spark, d).orderBy("seq").collect()
    ]
    assert got == [
        (1, 1, 100, dt.datetime(2024, 1, 1)),
        (2, 2, 250, dt.datetime(2024, 1, 1, 0, 0, 0, 120000)),
    ]
    exported = {r.key: r.value for r in balances.export_balances(spark, d).collect()}
    assert exported == {"AC01": '{"transactionCount":2,"balance":250,"lastUpdated":"2024-01-01T00:00:00.120Z"}'}


@pytest.mark.parametrize(
    "raw_amount, expected",
    [
        ("12.7", 12), ("-12.7", -12), ('"12"', 12), ("true", 1), ("false", 0), ("4.5e2", 450),
        ('"x"', 0), ('""', 0), ("null", 0), ("[1]", 0), ('{"v":1}', 0), ('"12.7"', 0), ('"-7"', -7),
        ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ],
)
def test_lenient_amounts(spark, scratch, raw_amount, expected):
    value = '{"name":"A","amount":%s,"time":"2024-01-01T00:00:00Z"}' % raw_amount
    d = txn_dir(spark, scratch, [(1, "A", value)])
    assert [r.amount for r in balances.ingest_transactions(spark, d).collect()] == [expected]


@pytest.mark.parametrize(
    "value, reason",
    [
        ('{"name":"A","amount":1}', "bad_time"),
        ('{"name":"A","time":"2024-01-01T00:00:00Z"}', "no_amount"),
        ('{"amount":1,"time":"2024-01-01T00:00:00+01:00"}', "bad_time"),
        ('{"amount":1,"time":"2024-01-01"}', "bad_time"),
        ('{"amount":1,"time":"2024-01-01 00:00:00Z"}', "bad_time"),
        ('{"amount":1,"time":1704067200000}', "bad_time"),
        ('{"amount":1,"time":"yesterday"}', "bad_time"),
        ('{"amount":1,"time":"2024-02-30T00:00:00Z"}', "bad_time"),
        ('{"amount":1,"time":"2024-01-01T24:00:00Z"}', "bad_time"),
        ('{"amount":1,"time":null}', "bad_time"),
        ('{"amount":1,"time":"2024-01-01T00:00:00.1234567890Z"}', "bad_time"),
        ('{"amount":1,"time":"2024-01-01T00:00:00Z"', "bad_json"),
        ("[1,2]", "bad_json"),
        ("not json", "bad_json"),
        ("", "bad_json"),
        ("null", "bad_json"),
        ("{}", "no_amount"),
    ],
)
def test_rejects_with_first_reason(spark, scratch, value, reason):
    d = txn_dir(spark, scratch, [(1, "A", value)])
    assert [r.reason for r in balances.transaction_rejects(spark, d).collect()] == [reason]
    assert balances.ingest_transactions(spark, d).count() == 0


def test_time_forms_and_millisecond_truncation(spark, scratch):
    d = txn_dir(
        spark,
        scratch,
        [
            (1, "A", '{"amount":1,"time":"2024-01-01T00:00:00.123456789Z"}'),
            (2, "A", '{"amount":1,"time":"1969-12-31T23:59:59.9995Z"}'),
            (3, "A", '{"amount":1,"time":"2024-01-01T00:00:00.1Z"}'),
        ],
    )
    got = {r.seq: r.event_time for r in balances.ingest_transactions(spark, d).collect()}
    assert got == {
        1: dt.datetime(2024, 1, 1, 0, 0, 0, 123000),
        2: dt.datetime(1969, 12, 31, 23, 59, 59, 999000),
        3: dt.datetime(2024, 1, 1, 0, 0, 0, 100000),
    }


def test_repeated_field_keeps_last_and_name_must_be_text(spark, scratch):
    d = txn_dir(spark, scratch, [(1, "A", '{"amount":5,"name":7,"time":"2024-01-01T00:00:00Z","amount":9}')])
    (row,) = balances.ingest_transactions(spark, d).collect()
    assert (row.amount, row.name) == (9, None)


def test_copies_apply_once_and_nulls_are_dropped(spark, scratch):
    v = txn("A", 10, "2024-01-01T00:00:00Z")
    rows = [(1, "A", v), (1, "A", v), (2, "A", v), (3, None, v), (4, "A", None)]
    d = txn_dir(spark, scratch, [r + (dt.datetime(2024, 1, 1, tzinfo=UTC),) for r in rows])
    (row,) = balances.account_balances(spark, d).collect()
    assert (row.transaction_count, row.balance) == (2, 20)
    assert [tuple(r)[0:2] for r in balances.replayed_txn_rows(spark, d).collect()] == [(1, "A")]
    dup = balances.producer_duplicate_transactions(spark, d).collect()
    assert [(r.account, r.copies, r.first_seq) for r in dup] == [("A", 2, 1)]


def test_late_transaction_cannot_move_time_back(spark, scratch):
    d = txn_dir(
        spark,
        scratch,
        [
            (1, "A", txn("A", 1, "2024-01-02T00:00:00Z")),
            (2, "A", txn("A", 2, "2024-01-01T00:00:00Z")),
            (3, "A", txn("A", 4, "2024-01-02T00:00:00Z")),
        ],
    )
    (row,) = balances.account_balances(spark, d).collect()
    assert (row.transaction_count, row.balance, row.last_updated) == (3, 7, dt.datetime(2024, 1, 2))
    late = [(r.seq, r.lag_ms) for r in balances.late_transactions(spark, d).collect()]
    assert late == [(2, 86_400_000)]


def test_times_before_1970_show_the_epoch(spark, scratch):
    d = txn_dir(spark, scratch, [(1, "A", txn("A", 1, "1969-06-01T00:00:00Z"))])
    (row,) = balances.export_balances(spark, d).collect()
    assert row.value == '{"transactionCount":1,"balance":1,"lastUpdated":"1970-01-01T00:00:00Z"}'


def test_sums_beyond_32_bits(spark, scratch):
    d = txn_dir(
        spark, scratch, [(1, "A", txn("A", 2147483647, "2024-01-01T00:00:00Z")), (2, "A", txn("A", 1, "2024-01-01T00:00:00Z"))]
    )
    assert [r.balance for r in balances.account_balances(spark, d).collect()] == [2147483648]


def test_sessions_split_on_gaps_over_thirty_minutes(spark, scratch):
    times = ["2024-01-01T00:00:00Z", "2024-01-01T00:30:00Z", "2024-01-01T01:00:00.001Z", "2024-01-01T00:10:00Z"]
    d = txn_dir(spark, scratch, [(i + 1, "A", txn("A", 1, t)) for i, t in enumerate(times)])
    got = sorted((r.session_start, r.session_end, r.transactions) for r in balances.transaction_sessions(spark, d).collect())
    assert got == [
        (dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 30), 3),
        (dt.datetime(2024, 1, 1, 1, 0, 0, 1000), dt.datetime(2024, 1, 1, 1, 0, 0, 1000), 1),
    ]


def test_daily_closing_balance_ends_at_final_balance(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    final = {r.account: r.balance for r in balances.account_balances(spark, d).collect()}
    closing = {}
    for r in balances.daily_balances(spark, d).orderBy("account", "day").collect():
        closing[r.account] = r.closing_balance
    assert closing == final


def test_rejects_and_valid_partition_the_records(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = spark.read.parquet(f"{d}/txn_log.parquet")
    records = log.where("key is not null and value is not null").select("seq").distinct().count()
    assert balances.ingest_transactions(spark, d).count() + balances.transaction_rejects(spark, d).count() == records


def test_quantiles_are_within_rank_tolerance(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    values = sorted(r.balance for r in balances.account_balances(spark, d).collect())
    n = len(values)
    for r in balances.balance_quantiles(spark, d).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.balance]
        assert any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)
