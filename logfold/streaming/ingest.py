"""Live topics kept as keyed logs that every job can read, from files, as its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.session import configure, stored
from logfold.sources.topics import CLOCK, sources_of, topic_log
from logfold.streaming.sinks import BATCH, read_output, write_batch


def run_topic_ingest(
    spark: SparkSession, records: DataFrame, output: str, checkpoint: str, topics: list[str], once: bool = True
) -> StreamingQuery:
    """Append the stream ``records`` of ``topics`` to one log each, ``<output>/<topic>.parquet``, exactly once.

    All logs share one order of arrival, so purchases can be joined with the profiles that
    were current. Each micro-batch is ordered as ``topic_log`` orders a whole topic and goes on
    from the last: what a partition's clock had reached is kept beside the logs.
    """
    configure(spark)
    sources = sources_of(records)
    kinds = ", ".join(f"{c} {dict(records.dtypes)[c]}" for c in sources)
    clocks_path = f"{output}/_clocks"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reached = read_output(session, clocks_path, f"{kinds}, {CLOCK} timestamp, seq bigint").where(F.col(BATCH) < batch_id)
        clocks = reached.groupBy(*sources).agg(F.max(CLOCK).alias(CLOCK))
        last = reached.agg(F.max("seq")).first()[0] or 0
        log = stored(topic_log(batch, clocks, last + 1), "topic")
        for topic in topics:
            own = log.where(F.col("topic") == topic) if "topic" in sources else log
            write_batch(own.drop(CLOCK, "topic"), f"{output}/{topic}.parquet", batch_id)
        # Written last: a batch that fails before is repeated from the clocks it started with.
        write_batch(log.groupBy(*sources).agg(F.max(CLOCK).alias(CLOCK), F.max("seq").alias("seq")), clocks_path, batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/ingest")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
