"""Reading document tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.session import fresh_folder


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/documents.parquet``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared storage folder and read back.

    This cuts the lineage where executors may be lost, and gives the optimizer the real
    size of the table, so that it broadcasts it only below the session's threshold.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_share(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def learnable(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document may be learned from: its checksum fold is not the held-out one."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]
