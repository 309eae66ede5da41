"""Bounded-memory summaries: distinct counts, heavy hitters, quantiles.

Each is an aggregate over mergeable sketches (Apache DataSketches inside Spark).
A single-group sketch aggregate would send one partial sketch per map task to
one reducer; on a large cluster that is one task merging gigabytes. So items
are first split into ``salts`` disjoint groups by a hash of the item: each
group's sketches are merged by its own reducer, and because the groups share no
item, their results combine exactly (distinct counts add up, heavy hitters are
a union). Only one small row per group meets at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Disjoint item groups per sketch aggregate: the number of reducers that merge. Tasks hash
# these aggregates up to 128 groups and sort their rows beyond that.
DEFAULT_SALTS = 64

# Theta sketch size (log2 of nominal entries). A theta sketch is exact while it
# holds fewer distinct values than its nominal size (16,384 here) and has a
# relative standard error of about 1/sqrt(16384) = 0.8% beyond that.
THETA_LG_NOMINAL = 14

# Items tracked by the frequent-items sketch behind approx_top_k. Its count error
# is at most about 3.5 / tracked of the items it saw (0.0000175 of them here).
TOP_K_TRACKED = 200_000

# KLL sketch size: normalized rank error about 0.3% at k = 1000.
KLL_K = 1000


def salt_of(item: Column, salts: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(salts))


def distinct_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    salts: int = DEFAULT_SALTS,
    lg_nominal: int = THETA_LG_NOMINAL,
) -> DataFrame:
    """Estimated number of distinct ``value``s per ``by`` group, as ``estimate``.

    Exact while each salt group holds fewer than 2**lg_nominal distinct values
    (so always below that many in total). The sketch skips empty strings, so
    every value gets a one-character prefix: the empty string counts like any
    other value.
    """
    tagged = F.concat(F.lit("v"), F.col(value).cast("string"))
    per_salt = df.where(F.col(value).isNotNull()).groupBy(*by, salt_of(F.col(value), salts).alias("_salt")).agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(tagged, F.lit(lg_nominal)))).alias("_est")
    )
    return per_salt.groupBy(*by).agg(F.sum("_est").cast("bigint").alias("estimate"))


def heavy_hitters(
    df: DataFrame,
    item: str,
    share: float,
    tolerance: float,
    salts: int = DEFAULT_SALTS,
    tracked: int = TOP_K_TRACKED,
) -> DataFrame:
    """Items that make up at least ``share`` of all rows, in one pass.

    Reports every item whose estimated count reaches ``share - tolerance/2`` of
    the rows; with the sketch error far below ``tolerance/2`` this includes every
    item at ``share`` and excludes every item below ``share - tolerance``.
    Columns: ``item``, ``est_count``. The total row count is summed over the
    salt groups (at most ``salts`` rows) by a window without partitions.
    """
    threshold = share - tolerance / 2.0
    k = int(1.0 / threshold) + 1
    per_salt = df.groupBy(salt_of(F.col(item), salts).alias("_salt")).agg(
        F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    with_total = per_salt.select("_top", F.sum("_n").over(Window.partitionBy()).alias("_total"))
    return (
        with_total.select(F.explode("_top").alias("_t"), "_total")
        .select(F.col("_t.item").alias("item"), F.col("_t.count").cast("bigint").alias("est_count"), "_total")
        .where(F.col("est_count") >= F.lit(threshold) * F.col("_total"))
        .drop("_total")
    )


def quantiles(value: Column, probabilities: list[float], k: int = KLL_K) -> Column:
    """Approximate quantiles of a 64-bit column, each a value of the column, from a KLL sketch."""
    sketch = F.call_function("kll_sketch_agg_bigint", value.cast("bigint"), F.lit(k))
    return F.call_function(
        "kll_sketch_get_quantile_bigint", sketch, F.array(*[F.lit(float(p)) for p in probabilities])
    )
