"""A training corpus from raw documents: clean, thin out copies, protect and mix.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that it leaves. Its
result is written as Parquet and read again by the next, so each stage can be restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.decontamination import without_leaks
from logfold.llm.mixing import mix
from logfold.llm.quality_rules import cleaned_documents
from logfold.llm.secret_scan import redacted
from logfold.llm.simhash import without_near_duplicates
from logfold.llm.tables import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with an edited text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are bad as a whole."""
    return _recounted(cleaned_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold an item of ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by labels."""
    return _recounted(redacted(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents to their sources' target weights; ``copy`` numbers the repetitions."""
    return mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("simhash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secrets),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus/" + name.replace(" ", "_"))
    return docs
