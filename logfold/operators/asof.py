"""Point-in-time lookup of a changelog table from a stream of events.

For each event, find the changelog record with the same key and the greatest
order position strictly below the event's: the table as it stood when the event
arrived. A delete (null value) is a record too, so an event after a delete finds
the delete, and a later record never repairs an earlier event.

Both inputs are unioned into one keyed sequence and scanned per key in order,
carrying the last change forward (``last(..., ignorenulls)`` over a struct, so a
delete is carried as a present record with a null value). As in
``logfold.operators.ordered``, the scan runs per (key, range of positions), and
the last change before each range comes from a per-(key, range) summary, so a
hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfold.operators.ordered import BUCKET, Buckets


def asof_lookup(
    events: DataFrame,
    changes: DataFrame,
    buckets: Buckets,
    key: str = "key",
    seq: str = "seq",
    value: str = "value",
) -> DataFrame:
    """Events with the change current at their position.

    Returns the event columns plus ``found`` (a change with a smaller position
    exists), ``current`` (its value, null when it is a delete or none exists),
    ``current_seq`` and ``key_known`` (the key has a change at any position).
    Keys must be non-null on both sides.
    """
    event_cols = events.columns
    event_struct = F.struct(*[F.col(c) for c in event_cols])
    ev = events.select(
        F.col(key).alias("_k"),
        F.col(seq).alias("_s"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("struct<v:string,s:bigint>").alias("_c"),
        event_struct.alias("_e"),
    )
    ch = changes.select(
        F.col(key).alias("_k"),
        F.col(seq).alias("_s"),
        F.lit(0).alias("_side"),
        F.struct(F.col(value).cast("string").alias("v"), F.col(seq).cast("bigint").alias("s")).alias("_c"),
        F.lit(None).cast(ev.schema["_e"].dataType).alias("_e"),
    )
    both = ev.unionByName(ch).withColumn(BUCKET, buckets.of("_s"))

    # One row per (key, range) holding a change: the last change inside it.
    # Only the changelog side carries text through this aggregate; the event
    # side contributes its (key, range) pairs, a hash aggregate.
    change_ranges = (
        ch.withColumn(BUCKET, buckets.of("_s"))
        .groupBy("_k", BUCKET)
        .agg(F.max_by("_c", F.col("_s")).alias("_last"))
        .withColumn("_has_change", F.lit(True))
    )
    event_ranges = (
        ev.select("_k", buckets.of("_s").alias(BUCKET))
        .distinct()
        .select("_k", BUCKET, F.lit(None).cast("struct<v:string,s:bigint>").alias("_last"), F.lit(False).alias("_has_change"))
    )
    per_key = Window.partitionBy("_k")
    earlier = per_key.orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        change_ranges.unionByName(event_ranges)
        .select(
            "_k",
            BUCKET,
            F.last("_last", ignorenulls=True).over(earlier).alias("_carry"),
            F.max("_has_change").over(per_key).alias("_key_known"),
        )
        .dropDuplicates(["_k", BUCKET])
    )

    # Within a range, events come before a change at an equal position: only
    # strictly smaller positions count.
    within = (
        Window.partitionBy("_k", BUCKET)
        .orderBy("_s", F.desc("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current = F.coalesce(F.last("_c", ignorenulls=True).over(within), F.col("_carry"))
    scanned = both.join(carried, on=["_k", BUCKET], how="inner").select(
        "_side", "_e", current.alias("_cur"), "_key_known"
    )
    return scanned.where(F.col("_side") == 1).select(
        *[F.col("_e").getField(c).alias(c) for c in event_cols],
        F.col("_cur").isNotNull().alias("found"),
        F.col("_cur").getField("v").alias("current"),
        F.col("_cur").getField("s").alias("current_seq"),
        F.coalesce(F.col("_key_known"), F.lit(False)).alias("key_known"),
    )
