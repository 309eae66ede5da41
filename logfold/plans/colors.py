"""Favorite-color tally: how many users currently prefer each color, with retraction.

Raw votes ``user,color`` are validated, re-keyed by user and normalized into the
log of accepted votes (user and color lower-cased, not trimmed; color green,
blue or red). Each user's current color is their accepted vote with the greatest
``seq``; an invalid vote leaves it standing. A color's count is the number of
users whose current color it is, and a color that fell to zero stays at zero.

When a user switches, their old color loses one (retraction, ``sub`` 0) before
the new color gains one (addition, ``sub`` 1); the update log carries both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.records import long_be_bytes
from logfold.functions.votes import ALLOWED_COLORS, MISSING_FIELD, NULL_VALUE, vote_color, vote_reason, vote_user
from logfold.operators.ordered import plan_buckets, neighbour_value, running_folds
from logfold.plans.words import fold_case_sql
from logfold.session import configure, storage_root
from logfold.sources.logs import VOTE_LOG, midpoint_cut, read_log, read_named_log, write_log

VOTES_PER_RANGE = 1_000_000


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_named_log(spark, data_dir, VOTE_LOG)


def classified(votes: DataFrame) -> DataFrame:
    """Each raw vote with ``reason`` (null when accepted), ``user`` and ``color``."""
    v = F.col("value")
    return votes.select("seq", "value", vote_reason(v).alias("reason"), vote_user(v).alias("user"), vote_color(v).alias("color"))


def accepted(votes: DataFrame) -> DataFrame:
    """The user-keyed log of accepted votes: ``seq``, ``user``, ``color``."""
    return classified(votes).where(F.col("reason").isNull()).select("seq", "user", "color")


def rejected(votes: DataFrame) -> DataFrame:
    """Votes that are null or have a comma but cannot be split into user and color."""
    return classified(votes).where(F.col("reason").isin(NULL_VALUE, MISSING_FIELD)).select("seq", "value", "reason")


def current(staged: DataFrame) -> DataFrame:
    """Each user's latest accepted vote (the accepted log read as a table).

    Colors come from the allow-list, so the aggregate carries the color's
    position in it: a fixed-width buffer that Spark aggregates by hashing,
    partially before the shuffle.
    """
    allowed = F.array(*[F.lit(c) for c in ALLOWED_COLORS])
    code = F.array_position(allowed, F.col("color")).cast("int")
    latest = staged.groupBy("user").agg(F.max_by(code, F.col("seq")).alias("_code"), F.max("seq").alias("seq"))
    return latest.select("user", F.element_at(allowed, F.col("_code")).alias("color"), "seq")


def color_table(staged: DataFrame) -> DataFrame:
    """Users per color; every color that ever received an accepted vote appears, zero included."""
    colors = staged.groupBy("color").agg(F.lit(0).alias("_any"))
    counts = current(staged).groupBy("color").agg(F.count(F.lit(1)).alias("count"))
    return colors.join(counts, "color", "left").select("color", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def with_previous_color(staged: DataFrame, votes: DataFrame) -> DataFrame:
    """Accepted votes with ``prev`` (the user's previous accepted color) and ``prev_exists``."""
    ranges = plan_buckets(votes, "seq", rows_per_bucket=VOTES_PER_RANGE)
    return neighbour_value(
        staged,
        keys=["user"],
        order=["seq"],
        order_key=F.col("seq"),
        buckets=ranges,
        value=F.col("color"),
        name="prev",
    )


def deltas(staged: DataFrame, votes: DataFrame) -> DataFrame:
    """-1 for the previous color (``sub`` 0) and +1 for the new one (``sub`` 1), per accepted vote."""
    with_prev = with_previous_color(staged, votes)
    retract = F.when(F.col("prev_exists"), F.struct(F.lit(0).alias("sub"), F.col("prev").alias("color"), F.lit(-1).alias("delta")))
    add = F.struct(F.lit(1).alias("sub"), F.col("color").alias("color"), F.lit(1).alias("delta"))
    rows = F.filter(F.array(retract, add), lambda r: r.isNotNull())
    return with_prev.select("seq", F.inline(rows)).select("seq", F.col("sub").cast("int"), "color", F.col("delta").cast("int"))


def count_records(table: DataFrame) -> DataFrame:
    return table.select(F.col("color").alias("key"), long_be_bytes(F.col("count")).alias("value"))


# ---------------------------------------------------------------- queries


def staged_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted votes, validated, re-keyed by user and lower-cased."""
    return accepted(read_votes(spark, data_dir))


def vote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined votes: null, or a comma but fewer than two fields."""
    return rejected(read_votes(spark, data_dir))


def current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest accepted color."""
    return current(staged_votes(spark, data_dir))


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per color, colors that fell to zero kept."""
    return color_table(staged_votes(spark, data_dir))


def color_counts_as_of(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Users per color as it stood after arrival position ``cut`` (default: middle of the log)."""
    votes = read_votes(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(votes)
    return color_table(accepted(votes.where(F.col("seq") <= F.lit(cut))))


def vote_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted vote as a retraction of the previous color and an addition of the new one."""
    votes = read_votes(spark, data_dir)
    return deltas(accepted(votes), votes)


def color_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per color at the end of each UTC day of arrival, colors that fell to zero kept.

    Vote changes are summed per day first; only one row per day and color is then added up.
    """
    days = spark.read.parquet(f"{data_dir}/arrival_days.parquet").groupBy("day").agg(F.max("seq").alias("cut"))
    ends = [(row["cut"], row["day"]) for row in days.orderBy("cut").collect()]
    if not ends:
        return spark.createDataFrame([], "day date, color string, count bigint")
    passed = F.size(F.filter(F.array(*[F.lit(cut).cast("bigint") for cut, _ in ends]), lambda cut: cut < F.col("seq")))
    changes = vote_deltas(spark, data_dir).groupBy("color", passed.alias("n")).agg(F.sum("delta").alias("delta"))
    calendar = spark.createDataFrame([(n, day) for n, (_, day) in enumerate(ends)], "n int, day date")
    grid = changes.groupBy("color").agg(F.min("n").alias("first")).join(calendar, F.col("first") <= F.col("n"))
    total = F.sum(F.coalesce("delta", F.lit(0))).over(Window.partitionBy("color").orderBy("n"))
    return grid.join(changes, ["color", "n"], "left").select("day", "color", total.cast("bigint").alias("count"))


def color_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each color's count after every retraction and addition, in vote order."""
    return running_counts(staged_votes(spark, data_dir))


def running_counts(staged: DataFrame) -> DataFrame:
    # The changes are summed per range and then row by row: work them out once.
    storage_root(staged.sparkSession)
    changes = deltas(staged, staged).checkpoint(eager=True)
    ranges = plan_buckets(changes, "seq", rows_per_bucket=VOTES_PER_RANGE)
    out = running_folds(
        changes, keys=["color"], order=["seq", "sub"], buckets=ranges, folds={"count": ("sum", F.col("delta"))}
    )
    return out.select("seq", "sub", "color", F.col("count").cast("bigint"))


def vote_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users move from one color to another between consecutive accepted votes."""
    votes = read_votes(spark, data_dir)
    moves = with_previous_color(accepted(votes), votes).where(F.col("prev_exists"))
    return moves.groupBy(F.col("prev").alias("from_color"), F.col("color").alias("to_color")).agg(
        F.count(F.lit(1)).alias("switches")
    )


def export_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final color counts in the shape of the color output log: color, 8 big-endian bytes."""
    return count_records(color_counts(spark, data_dir))


def publish_color_counts(spark: SparkSession, vote_log_path: str, out_dir: str) -> None:
    """Batch job: quarantine bad votes, write the accepted-vote log, the color table and the output log."""
    configure(spark)
    votes = read_log(spark, vote_log_path)
    rejected(votes).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    accepted(votes).write.mode("overwrite").parquet(f"{out_dir}/favorite-color-intermediary")
    staged = spark.read.parquet(f"{out_dir}/favorite-color-intermediary")
    color_table(staged).write.mode("overwrite").parquet(f"{out_dir}/color_counts")
    count_records(spark.read.parquet(f"{out_dir}/color_counts")).write.mode("overwrite").parquet(
        f"{out_dir}/favorite-color-output"
    )


def publish_color_count_updates(spark: SparkSession, vote_log_path: str, out_dir: str) -> None:
    """Batch job: quarantine bad votes, write the accepted-vote log, and append each color's count after every change."""
    configure(spark)
    votes, staged = read_log(spark, vote_log_path), f"{out_dir}/updates/favorite-color-intermediary"
    rejected(votes).write.mode("overwrite").parquet(f"{out_dir}/updates/vote-rejects")
    accepted(votes).write.mode("overwrite").parquet(staged)
    write_log(running_counts(spark.read.parquet(staged)), f"{out_dir}/updates/favorite-color-output")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FOLD_USER = fold_case_sql("split_part(body, ',', 1)")
_FOLD_COLOR = fold_case_sql("split_part(body, ',', 2)")

_CLASSIFIED_SQL = f"""
trimmed AS (SELECT seq, value, rtrim(value, ',') AS body FROM vote_log),
classified AS (
    SELECT seq, value, {_FOLD_USER} AS "user", {_FOLD_COLOR} AS color,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT contains(value, ',') THEN 'no_comma'
                WHEN NOT contains(body, ',') THEN 'missing_field'
                WHEN {_FOLD_COLOR} NOT IN ('green', 'blue', 'red') THEN 'color_not_allowed' END AS reason
    FROM trimmed
),
staged AS (SELECT seq, "user", color FROM classified WHERE reason IS NULL)"""

_CURRENT_SQL = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) AS rn FROM staged),
current AS (SELECT "user", color, seq FROM ranked WHERE rn = 1),
counts AS (
    SELECT c.color, CAST(count(cur."user") AS BIGINT) AS count
    FROM (SELECT DISTINCT color FROM staged) c LEFT JOIN current cur ON cur.color = c.color
    GROUP BY c.color
)"""

_DELTAS_SQL = """
prev AS (SELECT seq, color, lag(color) OVER (PARTITION BY "user" ORDER BY seq) AS prev_color,
                row_number() OVER (PARTITION BY "user" ORDER BY seq) AS nth FROM staged),
deltas AS (
    SELECT seq, 0 AS sub, prev_color AS color, -1 AS delta FROM prev WHERE nth > 1
    UNION ALL
    SELECT seq, 1 AS sub, color, 1 AS delta FROM prev
)"""

STAGED_VOTES_SQL = f'WITH {_CLASSIFIED_SQL} SELECT seq, "user", color FROM staged'

VOTE_REJECTS_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT seq, value, reason FROM classified WHERE reason IN ('null_value', 'missing_field')"""

CURRENT_VOTES_SQL = f'WITH {_CLASSIFIED_SQL}, {_CURRENT_SQL} SELECT "user", color, seq FROM current'

COLOR_COUNTS_SQL = f"WITH {_CLASSIFIED_SQL}, {_CURRENT_SQL} SELECT color, count FROM counts"

COLOR_COUNTS_AS_OF_SQL = f"""WITH cut AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS s FROM vote_log),
{_CLASSIFIED_SQL.replace("FROM vote_log", "FROM vote_log WHERE seq <= (SELECT s FROM cut)")}, {_CURRENT_SQL}
SELECT color, count FROM counts"""

VOTE_DELTAS_SQL = f"""WITH {_CLASSIFIED_SQL}, {_DELTAS_SQL}
SELECT seq, CAST(sub AS INTEGER) AS sub, color, CAST(delta AS INTEGER) AS delta FROM deltas"""

COLOR_COUNT_UPDATES_SQL = f"""WITH {_CLASSIFIED_SQL}, {_DELTAS_SQL}
SELECT seq, CAST(sub AS INTEGER) AS sub, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY seq, sub ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM deltas"""

VOTE_TRANSITIONS_SQL = f"""WITH {_CLASSIFIED_SQL}, {_DELTAS_SQL}
SELECT prev_color AS from_color, color AS to_color, CAST(count(*) AS BIGINT) AS switches
FROM prev WHERE nth > 1 GROUP BY ALL"""

EXPORT_COLOR_COUNTS_SQL = f"""WITH {_CLASSIFIED_SQL}, {_CURRENT_SQL}
SELECT color AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM counts"""

STAGED_VOTE_CHANGES_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT seq, "user", lag(color) OVER (PARTITION BY "user" ORDER BY seq) AS old_color, color AS new_color FROM staged"""
