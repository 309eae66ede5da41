"""Mixing sources to target weights by repeating or thinning their documents.

Only built-in column functions are used. Text is read once to count words; the plan per
source is a small aggregate, and each document's copies follow from the plan and a hash of
its id, so a rerun or a lost executor gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.llm.tables import documents, hash_share, stored

SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_RATE = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Per source of ``sized`` (``source``, ``size``): ``source_size`` and ``target``.

    Sources take ``weights`` in turn, in code point order with null last, and share the
    total size in proportion. No target exceeds ``max_rate`` times its source: with the
    sources in order of the level at which they fill up, each is full if the level that
    the rest would reach without it is at least its own. One row per source goes through
    one task; documents never do.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    totals = totals.withColumn("most", F.col("source_size") * float(max_rate))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    totals = totals.withColumn("level", level)
    totals = totals.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    rest = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(rest * F.col("weight"), F.col("most")))
    return totals.select("source", "source_size", target.alias("target"))


def _extra(seed: Column | int) -> Column:
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return hash_share(F.col("doc_id"), seed.cast("int")) < F.col("rate") - F.floor("rate")


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``rate`` (repetitions) and ``seed``.

    A fraction of the rate is met by one more copy of some documents, drawn by hash. Of
    ``SEEDS`` such draws, each source takes the one whose words come nearest its target.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(source_targets(sized, weights, max_rate).withColumn("rate", rate), "mixing")
    drawn = _by_source(sized, targets).groupBy("source").agg(
        *[F.sum(F.when(_extra(k), F.col("size")).otherwise(F.lit(0))).alias(f"draw_{k}") for k in range(SEEDS)]
    )
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"draw_{k}") - wanted).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    )
    plan = _by_source(drawn, targets).select("source", "source_size", "target", "rate", nearest["seed"].alias("seed"))
    return stored(plan, "mixing")


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_planned")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_planned"])).drop("_planned")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``source``) with their source's plan and ``copies`` to take."""
    return _by_source(rows, plan).withColumn(
        "copies", (F.floor("rate") + F.when(_extra(F.col("seed")), F.lit(1)).otherwise(F.lit(0))).cast("int")
    )


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) repeated to the target weights.

    Each document appears ``copy`` = 1, 2, ... as often as its source's rate asks for,
    at most ``MAX_RATE`` times, or not at all. A null text has size 0 and null is a source
    of its own. Repeated rows share one draw; a column ``copy`` of the input is replaced.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    keep = [c for c in docs.columns if c != "copy"]
    ids = docs.select("doc_id", "source", F.struct(*keep).alias("row"))
    taken = with_copies(ids, mixing_plan(sized)).where(F.col("copies") > 0)
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
