"""Kafka topics as keyed logs, and output logs written back to Kafka.

Topics are read in one order of arrival (see ``logfold.sources.topics``). A live topic is
kept as a log by ``logfold.streaming.ingest``, from which the streaming jobs read.

Spark's Kafka connector (``spark-sql-kafka-0-10``) must be on the classpath;
without it these functions raise an error naming the missing package.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.topics import topic_log

CONNECTOR = "org.apache.spark:spark-sql-kafka-0-10"


def _missing(exc: Exception) -> RuntimeError:
    return RuntimeError(f"Kafka needs {CONNECTOR} on the classpath: {exc}")


def _load(reader, servers: str, topics: list[str]) -> DataFrame:
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    try:
        return reader.option("startingOffsets", "earliest").load()
    except AnalysisException as exc:
        raise _missing(exc) from exc


def kafka_log(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A topic read once, from its earliest to its latest offsets, as a keyed log."""
    return topic_log(_load(spark.read, servers, [topic])).select("seq", "produced_at", "key", "value")


def kafka_records(
    spark: SparkSession, servers: str, topics: list[str], max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The records of ``topics`` as a stream, from their earliest offsets."""
    reader = spark.readStream
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _load(reader, servers, topics)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` records (string or binary) to a topic, with ``headers`` if they have any; at least once."""
    columns = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    columns += ["headers"] if "headers" in records.columns else []
    try:
        records.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    except AnalysisException as exc:
        raise _missing(exc) from exc


def kafka_batch_writer(servers: str, topic: str):
    """A ``foreachBatch`` function that writes each micro-batch's records to a topic."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_kafka(df, servers, topic)

    return write
