"""Column functions: output encodings, instants, and the storage folder rule."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logfold.functions.records import balance_json, enriched_text, instant_text, long_be_bytes
from logfold.plans import quality


@pytest.mark.parametrize("n", [0, 1, 3, 255, 256, 2**31, 2**63 - 1, -1, -(2**63)])
def test_long_as_eight_big_endian_bytes(spark, n):
    got = spark.range(1).select(long_be_bytes(F.lit(n).cast("bigint")).alias("b")).first().b
    assert bytes(got) == n.to_bytes(8, "big", signed=True)


@pytest.mark.parametrize(
    "millis, text",
    [
        (0, "1970-01-01T00:00:00Z"),
        (1704067200120, "2024-01-01T00:00:00.120Z"),
        (1704067200001, "2024-01-01T00:00:00.001Z"),
        (1704067261000, "2024-01-01T00:01:01Z"),
    ],
)
def test_instant_text(spark, millis, text):
    got = spark.range(1).select(instant_text(F.timestamp_millis(F.lit(millis))).alias("t")).first().t
    assert got == text


def test_balance_json_field_order(spark):
    row = spark.range(1).select(
        balance_json(F.lit(2).cast("bigint"), F.lit(-5).cast("bigint"), F.timestamp_millis(F.lit(0))).alias("j")
    ).first()
    assert row.j == '{"transactionCount":2,"balance":-5,"lastUpdated":"1970-01-01T00:00:00Z"}'


def test_enriched_text_keeps_empty_profile_brackets(spark):
    row = spark.range(1).select(
        enriched_text(F.lit("Pen (1)"), F.lit(""), F.lit(True)).alias("hit"),
        enriched_text(F.lit("Pen (1)"), F.lit(None).cast("string"), F.lit(False)).alias("miss"),
    ).first()
    assert (row.hit, row.miss) == ("Purchase=Pen (1),UserInfo=[]", "Purchase=Pen (1),UserInfo=null")


def test_storage_root_comes_from_the_session(spark):
    from logfold.session import fresh_folder, storage_root

    root = storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert fresh_folder(spark, "x").startswith(f"{root}/logfold/x/")


def test_hourly_drops_sum_to_the_summary(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    summary = {(r.log, r.reason): r.records for r in quality.dropped_record_summary(spark, d).collect()}
    hourly = {}
    for r in quality.dropped_records_by_hour(spark, d).collect():
        assert r.hour == r.hour.replace(minute=0, second=0, microsecond=0)
        hourly[(r.log, r.reason)] = hourly.get((r.log, r.reason), 0) + r.records
    assert hourly == summary
    assert isinstance(next(iter(quality.dropped_records_by_hour(spark, d).collect())).hour, dt.datetime)


def test_text_after_a_json_value_is_rejected(spark):
    from pyspark.sql import functions as F

    from logfold.functions.transactions import parse_variant

    texts = ['{"a": 1}', ' {"a": 1} ', "{}", '{"a": 1} xyz', '{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1}], [2', "{", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_variant(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == set(texts[:3])
