"""Order-dependent operators over keyed logs that stay parallel under hot keys.

Running counts, running balances, the previous or next record of a key and
as-of lookups all need each key's records in order (usually ``seq``, the arrival
position). A plain window partitioned by key sends a key's whole history to one
task, so a key that holds a third of a log becomes a third of the job on one core.

Here each key's history is cut into ranges of the ordering column ("buckets").
The part of a result that comes from inside a bucket is computed by a window
partitioned by (key, bucket); what the earlier buckets contribute comes from a
summary with one row per (key, bucket), folded by a window over the summary
and joined back. The summary of a hot key has one row per bucket, so no task
ever holds more than one bucket of one key. This is the classic two-level
prefix scan.

All folds used here (count, sum, max, last value) are associative, which is what
makes the per-bucket summaries composable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.session import stored

BUCKET = "_bucket"

# Rows of one (key, bucket) range at most, when the whole log is one key.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Never fewer ranges than this, so the carry-over path is always exercised.
DEFAULT_MIN_BUCKETS = 8


@dataclass(frozen=True)
class Buckets:
    """Equal-width ranges over a 64-bit ordering column."""

    low: int
    width: int
    count: int

    def of(self, column: str | Column) -> Column:
        c = F.col(column) if isinstance(column, str) else column
        return F.floor((c.cast("bigint") - F.lit(self.low)) / F.lit(self.width)).cast("bigint")


def plan_buckets(
    df: DataFrame,
    column: str | Column = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
    outliers: float = 0.0,
) -> Buckets:
    """Choose ranges for ``column`` from one pass over that column alone.

    The number of ranges grows with the number of rows, so a range of a single
    hot key stays near ``rows_per_bucket`` rows however large the log gets.
    With ``outliers``, that share of rows at either end does not stretch the
    ranges: such rows fall into further ranges of the same width.
    """
    c = F.col(column) if isinstance(column, str) else column
    low, high = F.min("o"), F.max("o")
    if outliers:
        ends = F.percentile_approx("o", [outliers, 1 - outliers], 10_000)
        low, high = ends[0], ends[1]
    row = df.select(c.cast("bigint").alias("o")).agg(low, high, F.count("o")).first()
    low, high, rows = row[0], row[1], row[2]
    if low is None:
        return Buckets(0, 1, 1)
    count = max(min_buckets, math.ceil(rows / rows_per_bucket))
    width = max(1, (high - low) // count + 1)
    return Buckets(low, width, count)


def _fold(kind: str, value: Column) -> Column:
    if kind == "count":
        return F.count(value)
    if kind == "sum":
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    raise ValueError(f"unknown fold {kind!r}")


def _combine(kind: str, value: Column) -> Column:
    return F.max(value) if kind == "max" else F.sum(value)


def _merge(kind: str, carried: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(carried, within)
    return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))


def running_folds(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    buckets: Buckets,
    folds: dict[str, tuple[str, Column]],
    bucket_on: str | Column = "seq",
    inclusive: bool = True,
) -> DataFrame:
    """Add, per row, folds over the rows of its key that come at or before it.

    ``folds`` maps an output column to ``(kind, value)`` with kind ``count``,
    ``sum`` or ``max``. With ``inclusive=False`` only strictly earlier rows count
    (null max, zero count and sum for a key's first row). ``order`` must be a
    total order within a key and consistent with ``bucket_on``. Keys must not be
    null.
    """
    part = [*keys, BUCKET]
    # The range summary aggregates partially before its (small) shuffle; the rows
    # themselves are shuffled once, by (key, range), for the window.
    data = df.withColumn(BUCKET, buckets.of(bucket_on))
    totals = data.groupBy(*part).agg(
        *[_fold(kind, value).alias(f"_t_{name}") for name, (kind, value) in folds.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *part,
        *[_combine(kind, F.col(f"_t_{name}")).over(earlier).alias(f"_c_{name}") for name, (kind, _) in folds.items()],
    )
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    joined = data.join(carried, on=part, how="inner")
    return joined.select(
        *df.columns,
        *[
            _merge(kind, F.col(f"_c_{name}"), _fold(kind, value).over(within)).alias(name)
            for name, (kind, value) in folds.items()
        ],
    )


def neighbour_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    order_key: Column,
    buckets: Buckets,
    value: Column,
    name: str,
    bucket_on: str | Column = "seq",
    direction: str = "previous",
) -> DataFrame:
    """Add the ``value`` of the key's previous (or next) row in ``order``.

    ``order_key`` is one orderable expression equivalent to ``order`` (a struct
    of the order columns works). The value is wrapped in a struct, so a row whose
    value is null is still a row: the neighbour of a row after a delete is the
    delete, not the row before it.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    part = [*keys, BUCKET]
    data = df.withColumn(BUCKET, buckets.of(bucket_on)).withColumn("_v", F.struct(value.alias("v")))
    pick = F.max_by if direction == "previous" else F.min_by
    totals = data.groupBy(*part).agg(pick("_v", order_key).alias("_edge"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    shift = F.lag if direction == "previous" else F.lead
    carried = totals.select(*part, shift("_edge").over(by_bucket).alias("_carry"))
    within = Window.partitionBy(*part).orderBy(*order)
    joined = data.join(carried, on=part, how="inner")
    neighbour = F.coalesce(shift("_v").over(within), F.col("_carry"))
    return joined.select(*df.columns, neighbour.getField("v").alias(name), neighbour.isNotNull().alias(f"{name}_exists"))


def numbered(df: DataFrame, order: Sequence[str | Column], name: str, first: int = 1) -> DataFrame:
    """Add each row's place in ``order`` over the whole table, counted from ``first``.

    Rows are sorted in ranges, one per task, and stored; a range's rows then count on from
    the rows of the ranges before it. ``order`` should tell rows apart: rows equal in it
    fall into one range.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    # The upper bits are the task's number, the lower 33 the row's place in it.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").count()
    starts = tasks.select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + F.lit(first)
    return placed.join(starts, "_task").select(*df.columns, place.alias(name))
