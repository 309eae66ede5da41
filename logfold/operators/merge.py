"""Keyed tables stored as Parquet and brought up to date by merges.

Each merge joins the stored rows with the changes since then and writes the result as one
new Parquet folder, named after the log position it reaches. The newest complete folder is
the table, so a merge that fails leaves the table as it was and can simply be run again.
Earlier folders stay for readers that started before the merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.session import fresh_folder


def _results(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete results under ``path``, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(f"{path}/rows")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Spark adds the mark to a folder once everything in it is written.
    marks = files.globStatus(hadoop.Path(root, "*/_SUCCESS"))
    return sorted(mark.getPath().getParent().getName() for mark in marks or [])


def _name(through: int) -> str:
    """A new folder name; names sort by position."""
    return f"{through:020d}-{uuid.uuid4().hex}"


def _newest(spark: SparkSession, path: str) -> str:
    results = _results(spark, path)
    if not results:
        raise ValueError(f"no stored table at {path}")
    return results[-1]


def create(table: DataFrame, path: str, through: int) -> None:
    """Store ``table`` (one row per key) as of log position ``through``."""
    table.write.parquet(f"{path}/rows/{_name(through)}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows."""
    return spark.read.parquet(f"{path}/rows/{_newest(spark, path)}")


def merge(
    spark: SparkSession,
    path: str,
    log: DataFrame,
    keys: Sequence[str],
    changes: Callable[[DataFrame], DataFrame],
    combine: Callable[[Callable[[str], Column], Callable[[str], Column]], list[Column]],
    rejects: Callable[[DataFrame], DataFrame] | None = None,
    live: Column | None = None,
) -> int:
    """Apply the records of ``log`` after the last merge to the stored table.

    ``changes`` turns new log records into one change row per key (key columns plus change
    columns). ``combine(old, change)`` gives the value columns of the merged row;
    ``old(name)`` is a column of the stored row (null for a new key) and ``change(name)`` a
    column of the change row (null for an unchanged key). Merged rows that do not satisfy
    ``live`` are deleted. What ``rejects`` makes of the new records is kept beside the
    table. Returns the largest position merged, or 0 when there was nothing new to merge.
    """
    newest = _newest(spark, path)
    fresh = log.where(F.col("seq") > int(newest.split("-")[0]))
    high = fresh.agg(F.max("seq")).first()[0]
    if high is None:
        return 0
    # Records that arrive while the merge runs are left to the next one.
    fresh = fresh.where(F.col("seq") <= high)
    name = _name(high)
    if rejects is not None:
        rejects(fresh).write.parquet(f"{path}/rejects/{name}")
    old = spark.read.parquet(f"{path}/rows/{newest}")
    merged = old.alias("o").join(changes(fresh).alias("c"), on=list(keys), how="full_outer").select(
        *keys, *combine(lambda column: F.col(f"o.{column}"), lambda column: F.col(f"c.{column}"))
    )
    (merged if live is None else merged.where(live)).write.parquet(f"{path}/rows/{name}")
    return high


def rejected(spark: SparkSession, path: str) -> DataFrame | None:
    """Records that complete merges could not apply, or None before the first merge."""
    merges = _results(spark, path)[1:]
    return spark.read.parquet(*[f"{path}/rejects/{name}" for name in merges]) if merges else None


def new_store(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a stored table under the shared storage root."""
    return fresh_folder(spark, purpose)
