"""The user profile changelog: lookup tables, compaction, versions and churn.

Each profile record upserts its user (the key); a null value deletes the user,
and an empty string is a profile. Records with a null key are ignored. Keys are
compared exactly (case-sensitive) and profile text is never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.operators import merge as store
from logfold.operators.changelog import compact, live_table, with_next_seq, with_previous_value
from logfold.operators.ordered import plan_buckets
from logfold.session import configure
from logfold.sources.logs import PROFILE_LOG, PURCHASE_LOG, midpoint_cut, read_log, read_named_log

PROFILES_PER_RANGE = 1_000_000


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_named_log(spark, data_dir, PROFILE_LOG)


def lookup_table(profiles: DataFrame) -> DataFrame:
    """The live users: ``user``, ``profile``, ``seq`` of the record that set it."""
    return live_table(profiles).select(F.col("key").alias("user"), F.col("value").alias("profile"), "seq")


def deltas(profiles: DataFrame) -> DataFrame:
    """Each record paired with the value it replaced, classified insert, update, delete or none."""
    ranges = plan_buckets(profiles, "seq", rows_per_bucket=PROFILES_PER_RANGE)
    paired = with_previous_value(profiles, ranges)
    old, new = F.col("old_value"), F.col("value")
    kind = (
        F.when(old.isNull() & new.isNotNull(), "insert")
        .when(old.isNotNull() & new.isNotNull(), "update")
        .when(old.isNotNull() & new.isNull(), "delete")
        .otherwise("none")
    )
    return paired.select("seq", F.col("key").alias("user"), "old_value", F.col("value").alias("new_value"), kind.alias("kind"))


# ---------------------------------------------------------------- queries


def live_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user lookup table: upserts applied, deleted users removed."""
    return lookup_table(read_profiles(spark, data_dir))


def profiles_as_of(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """The lookup table as it stood after arrival position ``cut`` (default: middle of the log)."""
    profiles = read_profiles(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(profiles)
    return lookup_table(profiles.where(F.col("seq") <= F.lit(cut)))


def profile_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per field and value shape (pair, no_value, bare, empty) found in profile text."""
    part = F.col("part")
    name = F.rtrim(F.substring_index(part, "=", 1))
    shape = (
        F.when(part == "", "empty").when(~part.contains("="), "bare").when(part.endswith("=") & (F.instr(part, "=") == F.length(part)), "no_value").otherwise("pair")
    )
    found = F.transform(F.split("value", ","), lambda p: F.trim(p))
    parts = read_profiles(spark, data_dir).where("key is not null and value is not null")
    parts = parts.select(F.explode(F.array_distinct(found)).alias("part"), "seq")
    fields = parts.select("seq", F.when(shape.isin("empty", "bare"), "").otherwise(name).alias("field"), shape.alias("shape"))
    return fields.distinct().groupBy("field", "shape").agg(F.count("*").alias("records"))


def live_profiles_merge(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Apply profile changes after ``cut`` (deletes included) to a stored table built as of ``cut``."""
    profiles = read_profiles(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(profiles)
    path = store.new_store(spark, "profile_store")
    store.create(lookup_table(profiles.where(F.col("seq") <= F.lit(cut))), path, through=cut)
    merge_profiles(spark, path, profiles)
    return store.read(spark, path).select("user", "profile", "seq")


def merge_profiles(spark: SparkSession, path: str, profiles: DataFrame) -> int:
    """Upsert or delete each user changed since the stored table's last merge."""
    return store.merge(
        spark,
        path,
        profiles,
        keys=["user"],
        changes=lambda new: compact(new).select(F.col("key").alias("user"), F.col("value").alias("profile"), "seq"),
        combine=lambda old, new: [
            F.when(new("seq").isNotNull(), new("profile")).otherwise(old("profile")).alias("profile"),
            F.coalesce(new("seq"), old("seq")).alias("seq"),
        ],
        live=F.col("profile").isNotNull(),
    )


def compact_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog compacted to the last record per user, deletes kept."""
    return compact(read_profiles(spark, data_dir)).select("seq", "produced_at", "key", "value")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile versions with validity ranges of arrival positions (``valid_from`` < s <= ``valid_to``)."""
    profiles = read_profiles(spark, data_dir)
    ranges = plan_buckets(profiles, "seq", rows_per_bucket=PROFILES_PER_RANGE)
    versions = with_next_seq(profiles, ranges).where(F.col("value").isNotNull())
    return versions.select(
        F.col("key").alias("user"),
        F.col("value").alias("profile"),
        F.col("seq").alias("valid_from"),
        F.col("next_seq").alias("valid_to"),
    )


def profile_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile change with the value it replaced and its kind."""
    return deltas(read_profiles(spark, data_dir))


def profile_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: how often the profile was created, changed and deleted, and whether it is live."""
    d = deltas(read_profiles(spark, data_dir))
    return d.groupBy("user").agg(
        F.count(F.when(F.col("kind") == "insert", 1)).alias("inserts"),
        F.count(F.when(F.col("kind") == "update", 1)).alias("updates"),
        F.count(F.when(F.col("kind") == "delete", 1)).alias("deletes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.col("new_value").isNotNull(), F.col("seq")).alias("live"),
    )


def purchase_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases re-sent by the client: same user, value and producer time under several positions."""
    configure(spark)
    purchases = read_named_log(spark, data_dir, PURCHASE_LOG)
    return (
        purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key", "value", "produced_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
        .where(F.col("copies") >= 2)
        .select(F.col("key").alias("user"), "value", "produced_at", "copies", "first_seq")
    )


def publish_profiles(spark: SparkSession, profile_log_path: str, out_dir: str) -> None:
    """Batch job: write the compacted changelog, and the table of live users built from it."""
    configure(spark)
    compacted = f"{out_dir}/compacted-profiles"
    last = compact(read_log(spark, profile_log_path)).select("seq", "produced_at", "key", "value")
    last.write.mode("overwrite").parquet(compacted)
    lookup_table(read_log(spark, compacted)).write.mode("overwrite").parquet(f"{out_dir}/live_profiles")


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# DuckDB's arg_max skips null values and would miss deletes, so the latest
# record per key is taken with row_number().

_PROFILES_SQL = """
prof AS (SELECT seq, produced_at, key, value FROM profile_log WHERE key IS NOT NULL),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM prof) WHERE rn = 1
)"""

_DELTAS_SQL = """
paired AS (SELECT seq, key, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old_value, value AS new_value FROM prof),
deltas AS (
    SELECT seq, key AS "user", old_value, new_value,
           CASE WHEN old_value IS NULL AND new_value IS NOT NULL THEN 'insert'
                WHEN old_value IS NOT NULL AND new_value IS NOT NULL THEN 'update'
                WHEN old_value IS NOT NULL AND new_value IS NULL THEN 'delete'
                ELSE 'none' END AS kind
    FROM paired
)"""

LIVE_PROFILES_SQL = f'WITH {_PROFILES_SQL} SELECT key AS "user", value AS profile, seq FROM latest WHERE value IS NOT NULL'

PROFILES_AS_OF_SQL = f"""WITH cut AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS s FROM profile_log),
{_PROFILES_SQL.replace("WHERE key IS NOT NULL", "WHERE key IS NOT NULL AND seq <= (SELECT s FROM cut)")}
SELECT key AS "user", value AS profile, seq FROM latest WHERE value IS NOT NULL"""

COMPACT_PROFILES_SQL = f"""WITH {_PROFILES_SQL}
SELECT seq, timezone('UTC', produced_at) AS produced_at, key, value FROM latest"""

PROFILE_HISTORY_SQL = f"""WITH {_PROFILES_SQL},
versions AS (SELECT key, value, seq, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq FROM prof)
SELECT key AS "user", value AS profile, seq AS valid_from, next_seq AS valid_to FROM versions WHERE value IS NOT NULL"""

PROFILE_DELTAS_SQL = f'WITH {_PROFILES_SQL}, {_DELTAS_SQL} SELECT seq, "user", old_value, new_value, kind FROM deltas'

PROFILE_CHURN_SQL = f"""WITH {_PROFILES_SQL}, {_DELTAS_SQL}
SELECT "user",
       CAST(count(*) FILTER (WHERE kind = 'insert') AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE kind = 'update') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE kind = 'delete') AS BIGINT) AS deletes,
       min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(new_value IS NOT NULL, seq) AS live
FROM deltas GROUP BY "user\""""

PURCHASE_RETRIES_SQL = """
SELECT key AS "user", value, timezone('UTC', produced_at) AS produced_at,
       CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq
FROM purchase_log WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value, produced_at HAVING count(*) >= 2"""
