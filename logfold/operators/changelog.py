"""Changelog tables: latest value per key, live lookup tables, compaction, versions.

A changelog is a log whose records upsert their key, with a null value deleting
it. The latest record per key is found with ``max_by`` over ``seq``, an
aggregate Spark computes partially before the shuffle, so a hot key costs one
partial row per task rather than a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.ordered import Buckets, neighbour_value


def latest_by_key(log: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """The record with the greatest ``seq`` for each non-null key, all columns kept."""
    others = [c for c in log.columns if c != key]
    latest = (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(seq)).alias("_r"))
    )
    return latest.select(*[F.col("_r").getField(c).alias(c) if c != key else F.col(key) for c in log.columns])


def live_table(log: DataFrame, key: str = "key", seq: str = "seq", value: str = "value") -> DataFrame:
    """Keys whose latest record is not a delete, with that value and its ``seq``."""
    return latest_by_key(log.select(key, seq, value), key, seq).where(F.col(value).isNotNull())


def compact(log: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """The last record of each key, deletes kept: a smaller log with the same live table."""
    return latest_by_key(log, key, seq)


def with_previous_value(
    log: DataFrame, buckets: Buckets, key: str = "key", seq: str = "seq", value: str = "value"
) -> DataFrame:
    """Each record with ``old_value``: the value of the key's record just before it."""
    return neighbour_value(
        log.where(F.col(key).isNotNull()),
        keys=[key],
        order=[seq],
        order_key=F.col(seq),
        buckets=buckets,
        value=F.col(value),
        name="old_value",
        bucket_on=seq,
        direction="previous",
    )


def with_next_seq(log: DataFrame, buckets: Buckets, key: str = "key", seq: str = "seq") -> DataFrame:
    """Each record with ``next_seq``: the ``seq`` of the key's next record, or null."""
    return neighbour_value(
        log.where(F.col(key).isNotNull()),
        keys=[key],
        order=[seq],
        order_key=F.col(seq),
        buckets=buckets,
        value=F.col(seq),
        name="next_seq",
        bucket_on=seq,
        direction="next",
    )
