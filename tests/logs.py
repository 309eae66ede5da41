"""Build small keyed logs for tests: rows of (seq, key, value[, produced_at])."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from logfold.sources.logs import LOG_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def write_log(spark, folder: str, name: str, rows, files: int = 1) -> str:
    """Write ``rows`` as ``<folder>/<name>.parquet``; returns ``folder``."""
    full = []
    for i, row in enumerate(rows):
        seq, key, value = row[:3]
        produced = row[3] if len(row) > 3 else START + dt.timedelta(seconds=i)
        full.append((seq, produced, key, value))
    df = spark.createDataFrame(full, LOG_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_log_files(spark, folder: str, rows, files: int) -> list[str]:
    """Write ``rows`` split in seq order over ``files`` Parquet files in ``folder`` (one log per folder)."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(rows) // files))
    paths = []
    for n in range(files):
        chunk = rows[n * size : (n + 1) * size]
        if not chunk:
            break
        path = os.path.join(folder, f"part-{n:04d}.parquet")
        table = pa.table(
            {
                "seq": pa.array([r[0] for r in chunk], pa.int64()),
                "produced_at": pa.array(
                    [r[3] if len(r) > 3 else START + dt.timedelta(seconds=n * size + i) for i, r in enumerate(chunk)],
                    pa.timestamp("us", tz="UTC"),
                ),
                "key": pa.array([r[1] for r in chunk], pa.string()),
                "value": pa.array([r[2] for r in chunk], pa.string()),
            }
        )
        pq.write_table(table, path)
        paths.append(path)
    return paths


def rows_of(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out) if order is None else sorted(out, key=order)
