"""Exactly-once file sinks for micro-batch outputs, and readers of what they wrote.

Each micro-batch is written to its own folder ``<log>/_batch=<id>`` with
overwrite. Spark re-runs a batch after a failure with the same id and the same
input (the checkpoint's offset log fixes both), so a re-run replaces its own
earlier attempt instead of adding to it: the output log holds every batch
exactly once. Update-mode results (one row per changed key per batch) are read
back as a table by keeping each key's row from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")


def batch_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, log_path, batch_id)

    return write


def fan_out_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """Write several projections of one micro-batch, each exactly once, computing the batch once."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for path, project in outputs.items():
                write_batch(project(df), path, batch_id)
        finally:
            df.unpersist()

    return write


def read_output(spark: SparkSession, log_path: str, schema: str | None = None) -> DataFrame:
    """Every row an output log holds, with its ``_batch``; empty when nothing was written."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    try:
        return reader.parquet(log_path)
    except AnalysisException as missing:
        if schema is None or missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


def read_batch(spark: SparkSession, log_path: str, batch_id: int, schema: str) -> DataFrame:
    """What one micro-batch wrote to an output log; empty when that batch wrote nothing."""
    path = f"{log_path}/{BATCH}={batch_id}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce an update log to a table: each key's row from its latest batch."""
    cols = [c for c in updates.columns if c not in (*keys, BATCH)]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
