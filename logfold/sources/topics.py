"""Records of partitioned topics as keyed logs with one order of arrival.

A topic orders records only within a partition, by offset, and their timestamps may go
back. A record's place is set by its clock: the latest timestamp in its partition up to the
record itself. Records follow each other by clock, then by topic, partition and offset. So
each partition keeps its order, records of several partitions and topics interleave as they
arrived, and ``seq`` numbers the result without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.operators.ordered import numbered, plan_buckets, running_folds
from logfold.session import stored

CLOCK = "_clock"
IDENTITY = "identity"


def sources_of(records: DataFrame) -> list[str]:
    """The columns that name a record's partition; several topics share partition numbers."""
    return [c for c in ("topic", "partition") if c in records.columns]


def topic_log(records: DataFrame, clocks: DataFrame | None = None, first: int = 1) -> DataFrame:
    """``records`` of one or more topics as a log, with their source and ``offset`` beside it.

    ``records`` have ``partition``, ``offset``, ``timestamp``, ``key`` and ``value``, and ``topic`` if there
    are several, as a topic's reader gives them. ``clocks`` has the clock that each
    partition had reached before them; ``seq`` is counted from ``first``.
    """
    sources = sources_of(records)
    # Read once: a live topic grows between two reads.
    kept = stored(records.select(*sources, "offset", "timestamp", "key", "value"), "topic")
    latest = {CLOCK: ("max", F.col("timestamp"))}
    timed = running_folds(kept, sources, ["offset"], plan_buckets(kept, "offset"), latest, bucket_on="offset")
    if clocks is not None:
        before = clocks.select(*sources, F.col(CLOCK).alias("_before"))
        timed = timed.join(before, sources, "left").withColumn(CLOCK, F.greatest(CLOCK, "_before"))
    return numbered(timed, [CLOCK, *sources, "offset"], "seq", first).select(
        *sources,
        "offset",
        F.col("timestamp").alias("produced_at"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "seq",
        CLOCK,
    )


def identity_headers(identity: Column) -> Column:
    """Record headers that carry ``identity``, which a repeated write of a record keeps."""
    return F.array(F.struct(F.lit(IDENTITY).alias("key"), identity.cast("binary").alias("value")))


def read_once(records: DataFrame) -> DataFrame:
    """``records`` (batch or stream) without those whose identity was read before."""
    own = F.filter("headers", lambda h: h["key"] == IDENTITY)[0]["value"]
    return records.withColumn("_identity", own).dropDuplicates(["_identity"]).drop("_identity", "headers")
