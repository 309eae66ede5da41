"""Keyed message logs as Spark tables: declared schema, batch and stream reads, sinks.

A log is a table of records in arrival order. ``seq`` is the arrival position
(one order across all logs of a data set); ``produced_at`` is the producer's
clock and is *not* ordered; ``key`` and ``value`` are nullable strings, and a
null value is a delete (tombstone) where the log is a changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("produced_at", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The logs of one data set, by name.
LINE_LOG = "line_log"
VOTE_LOG = "vote_log"
TXN_LOG = "txn_log"
PROFILE_LOG = "profile_log"
PURCHASE_LOG = "purchase_log"


def log_path(data_dir: str, name: str) -> str:
    """Location of log ``name`` inside a data set folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed log as stored, with the declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_named_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log(spark, log_path(data_dir, name))


# Input bytes per micro-batch unless a file count is given: bounds the rows one
# key's state function sees at once, however large a backlog is.
DEFAULT_TRIGGER_BYTES = 512 * 1024 * 1024


def stream_log(
    spark: SparkSession,
    folder: str | DataFrame,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = DEFAULT_TRIGGER_BYTES,
) -> DataFrame:
    """Read a keyed log as a stream of Parquet files arriving in ``folder``.

    ``name`` restricts the stream to files whose names start with it and end in
    ``.parquet`` (``<name>.parquet`` in a data set folder, or ``<name>-0001.parquet``
    and so on as files arrive), since one folder may hold several logs side by
    side; it may be a glob alternation such as ``{a,b}``. Without it every Parquet
    file in the folder belongs to the log. Files are taken in modification-time order; each
    micro-batch takes ``max_files_per_trigger`` files, or else files up to
    ``max_bytes_per_trigger`` bytes (at least one). A stream that is given in place of a
    folder is the log itself.
    """
    if isinstance(folder, DataFrame):
        return folder
    # A log may be stored as a folder, also with one folder per micro-batch that wrote it.
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(folder if name is None else f"{folder.rstrip('/')}/{name}*.parquet")


def seq_range(log: DataFrame, seq: str = "seq") -> tuple[int | None, int | None, int]:
    """Smallest and largest ``seq`` and the number of rows, in one pass over one column."""
    row = log.agg(F.min(seq), F.max(seq), F.count(F.lit(1))).first()
    return row[0], row[1], row[2]


def midpoint_cut(log: DataFrame, seq: str = "seq") -> int:
    """Default arrival position for as-of and merge jobs: the middle of the log's seq range."""
    low, high, _ = seq_range(log, seq)
    if low is None:
        return 0
    return low + (high - low) // 2


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a log stored as Parquet."""
    df.write.mode(mode).parquet(path)
