"""Topics become logs in one order of arrival, read at once or as a stream; a missing connector is named."""

import datetime as dt
import random

import pytest

from logfold.plans.enrichment import enriched_purchases_left
from logfold.sources import kafka
from logfold.sources.topics import topic_log
from logfold.streaming import jobs
from logfold.streaming.ingest import run_topic_ingest

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
RECORD = "topic string, partition int, `offset` bigint, timestamp timestamp, key binary, value binary"


def records(spark, rows):
    """Rows of (topic, partition, offset, milliseconds, key, value)."""
    as_bytes = lambda text: None if text is None else bytearray(text, "utf-8")
    return spark.createDataFrame(
        [(t, p, o, START + dt.timedelta(milliseconds=ms), as_bytes(k), as_bytes(v)) for t, p, o, ms, k, v in rows], RECORD
    )


def test_offsets_of_one_millisecond_and_times_that_go_back(spark):
    rows = [("t", 0, 4095, 10, "k", "set"), ("t", 0, 4096, 10, "k", None), ("t", 1, 4095, 5, "k", ""), ("t", 1, 4096, 20, None, "x"),
            ("t", 1, 4097, 3, "k", "after 20"), ("t", 0, 4097, 15, "k", "before 20")]
    log = topic_log(records(spark, rows)).orderBy("seq").collect()
    assert [(r.partition, r.offset) for r in log] == [(1, 4095), (0, 4095), (0, 4096), (0, 4097), (1, 4096), (1, 4097)]
    assert [r.seq for r in log] == [1, 2, 3, 4, 5, 6]
    assert [r.value for r in log] == ["", "set", None, "before 20", "x", "after 20"]


def made_up_topics(n):
    """Profile changes and purchases of a few users over three partitions, times up to 50 ms back."""
    r, rows, ends = random.Random(4), [], {}
    for i in range(n):
        topic, user = r.choice(["profile_log", "purchase_log"]), f"u{r.randrange(6)}"
        place = (topic, r.randrange(3) if topic == "purchase_log" else int(user[1]) % 3)
        ends[place] = ends.get(place, -1) + 1
        value = None if topic == "profile_log" and r.random() < 0.3 else f"{topic}{i}"
        rows.append((*place, ends[place], 10 * i - r.randrange(50), user, value))
    return rows


def test_live_topics_feed_the_enrichment_job(spark, scratch):
    rows = made_up_topics(120)
    source, logs, check = f"{scratch}/topic", f"{scratch}/logs", f"{scratch}/check"
    for at in range(0, 120, 40):
        records(spark, rows[at : at + 40]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RECORD).parquet(source)
        run_topic_ingest(spark, stream, logs, check, ["profile_log", "purchase_log"]).awaitTermination()
    log = spark.read.parquet(f"{logs}/purchase_log.parquet").collect()
    placed = sorted((r.partition, r.offset, r.seq) for r in log)
    assert [p[:2] for p in placed] == sorted(r[1:3] for r in rows if r[0] == "purchase_log")
    assert all(a[2] < b[2] for a, b in zip(placed, placed[1:]) if a[0] == b[0])
    both = [r.seq for name in ("profile_log", "purchase_log") for r in spark.read.parquet(f"{logs}/{name}.parquet").collect()]
    assert sorted(both) == list(range(1, 121))
    for query in jobs.run_enrichment_stream(spark, logs, f"{scratch}/out", check):
        query.awaitTermination()
    got = jobs.final_enrichment(spark, f"{scratch}/out/user-purchases-left-join")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, enriched_purchases_left(spark, logs).collect()))


def test_missing_connector_is_reported(spark):
    with pytest.raises(Exception) as info:
        kafka.kafka_log(spark, "localhost:1", "words")
    assert "kafka" in str(info.value).lower()
