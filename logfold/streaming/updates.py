"""Update logs of streams: the running value after every record, in whatever order records arrive.

Each micro-batch keeps its records and states all updates from its earliest record on, so a
late record corrects the updates after it. They continue from a summary of the records
before: one row per key in the form of a record, which the running value passes first.
Every few batches the summary of all records so far is stored, so that a batch reads the
last one and the records since, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.streaming.sinks import BATCH, read_batch, read_output, write_batch

SUMMARY_EVERY = 10


def update_writer(
    output: str, log_path: str, schema: str,
    summarize: Callable[[DataFrame], DataFrame], updates: Callable[[DataFrame], DataFrame],
    summary_every: int = SUMMARY_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the updates of its records to ``log_path``.

    ``schema`` is that of the records, with their position ``seq``. ``summarize`` reduces
    records to one per key that stands for them all, at the last one's position;
    ``updates`` gives the rows to publish for records, each with its record's ``seq``.
    """
    records_path, summaries_path = f"{output}/_records", f"{output}/_summaries"

    def write(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        write_batch(records, records_path, batch_id)
        kept = read_output(spark, records_path, schema).where(F.col(BATCH) <= batch_id)
        since = kept.where(F.col(BATCH) == batch_id).agg(F.min("seq")).first()[0]
        if since is None:
            return
        known = _summary_before(spark, kept, since, batch_id)
        before = summarize(known.where(F.col("seq") < since))
        stated = updates(before.unionByName(known.where(F.col("seq") >= since)))
        write_batch(stated.where(F.col("seq") >= since), log_path, batch_id)
        if (batch_id + 1) % summary_every == 0:
            write_batch(summarize(known), summaries_path, batch_id)

    def _summary_before(spark: SparkSession, kept: DataFrame, since: int, batch_id: int) -> DataFrame:
        """All records so far, those before ``since`` partly as a stored summary."""
        for stored in range(batch_id // summary_every * summary_every - 1, 0, -summary_every):
            summary = read_batch(spark, summaries_path, stored, schema)
            high = summary.agg(F.max("seq")).first()[0]
            if high is not None and high < since:
                newer = kept.where(F.col(BATCH) > stored).drop(BATCH)
                # Late records may be copies of records that the summary has counted.
                late = newer.where(F.col("seq") <= high)
                low = late.agg(F.min("seq")).first()[0]
                if low is not None:
                    counted = kept.where((F.col(BATCH) <= stored) & F.col("seq").between(low, high))
                    late = late.join(counted.select("seq").distinct(), "seq", "left_anti")
                return summary.unionByName(late).unionByName(newer.where(F.col("seq") > high))
        return kept.drop(BATCH)

    return write


def final_updates(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """Each update as last stated: a batch replaces what earlier ones wrote from its first ``seq`` on."""
    stated = read_output(spark, log_path, schema)
    later = Window.orderBy(F.desc(BATCH)).rowsBetween(Window.unboundedPreceding, -1)
    # One row per micro-batch. Shuffled by batch, all updates of a batch would meet in one task.
    batches = stated.groupBy(BATCH).agg(F.min("seq").alias("_since")).select(BATCH, F.min("_since").over(later).alias("_until"))
    valid = stated.join(F.broadcast(batches), BATCH).where(F.col("_until").isNull() | (F.col("seq") < F.col("_until")))
    return valid.drop(BATCH, "_until")
