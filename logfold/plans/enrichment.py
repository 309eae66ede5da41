"""Purchase enrichment: each purchase joined to its user's profile.

The point-in-time joins see the profile table as it stood when the purchase
arrived: the profile record with the same key and the greatest ``seq`` below the
purchase's. A delete before the purchase, or no record yet, leaves it
unmatched, and a later profile never repairs an earlier purchase. The
current-profile joins use the final lookup table instead.

Purchases with a null key or value are dropped; profile records with a null key
are ignored. A match reads ``Purchase=<p>,UserInfo=[<u>]`` and a miss
``Purchase=<p>,UserInfo=null``; text is copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.records import enriched_text
from logfold.operators.asof import asof_lookup
from logfold.operators.ordered import plan_buckets
from logfold.plans.profiles import lookup_table
from logfold.session import configure, stored
from logfold.sources.logs import PROFILE_LOG, PURCHASE_LOG, read_log, read_named_log
from logfold.streaming.sinks import BATCH

EVENTS_PER_RANGE = 1_000_000

# The output logs.
LEFT_LOG = "user-purchases-left-join"
INNER_LOG = "user-purchases-join"

MATCHED = "matched"
DELETED = "deleted"
NOT_YET = "not_yet"
UNKNOWN = "unknown"


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Purchases (null key or value dropped) and profile records (null key ignored)."""
    configure(spark)
    purchases = read_named_log(spark, data_dir, PURCHASE_LOG).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    profiles = read_named_log(spark, data_dir, PROFILE_LOG).where(F.col("key").isNotNull())
    return purchases, profiles


def point_in_time(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases with the profile current at their arrival (``found``, ``current``, ``key_known``)."""
    both = purchases.select("seq").unionByName(profiles.select("seq"))
    ranges = plan_buckets(both, "seq", rows_per_bucket=EVENTS_PER_RANGE)
    return asof_lookup(purchases.select("seq", "key", "value"), profiles.select("seq", "key", "value"), ranges)


def left_enriched(looked_up: DataFrame) -> DataFrame:
    matched = F.col("found") & F.col("current").isNotNull()
    return looked_up.select("seq", "key", enriched_text(F.col("value"), F.col("current"), matched).alias("enriched"), matched.alias("_matched"))


def with_current_profile(purchases: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    """Purchases joined to the final lookup table (size decided at run time by the optimizer)."""
    table = lookup_table(profiles).select(F.col("user").alias("key"), "profile")
    return purchases.select("seq", "key", "value").join(table, on="key", how=how)


# ---------------------------------------------------------------- queries


def enriched_purchases_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the profile current when it arrived, or a null marker."""
    purchases, profiles = read_inputs(spark, data_dir)
    return left_enriched(point_in_time(purchases, profiles)).drop("_matched")


def enriched_purchases_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose user had a live profile when they arrived, enriched with it."""
    purchases, profiles = read_inputs(spark, data_dir)
    return left_enriched(point_in_time(purchases, profiles)).where(F.col("_matched")).drop("_matched")


def enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the point-in-time lookup found for each purchase: matched, deleted, not_yet or unknown."""
    purchases, profiles = read_inputs(spark, data_dir)
    looked_up = point_in_time(purchases, profiles)
    outcome = (
        F.when(F.col("found") & F.col("current").isNotNull(), F.lit(MATCHED))
        .when(F.col("found"), F.lit(DELETED))
        .when(F.col("key_known"), F.lit(NOT_YET))
        .otherwise(F.lit(UNKNOWN))
    )
    return looked_up.select("seq", "key", outcome.alias("outcome"))


def current_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of users live at the end of the profile log, enriched with the final profile."""
    purchases, profiles = read_inputs(spark, data_dir)
    joined = with_current_profile(purchases, profiles, "inner")
    return joined.select("seq", "key", enriched_text(F.col("value"), F.col("profile"), F.lit(True)).alias("enriched"))


def current_profile_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the user's final profile, or a null marker."""
    purchases, profiles = read_inputs(spark, data_dir)
    joined = with_current_profile(purchases, profiles, "left")
    matched = F.col("profile").isNotNull()
    return joined.select("seq", "key", enriched_text(F.col("value"), F.col("profile"), matched).alias("enriched"))


def stale_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose point-in-time profile differs from the user's final profile."""
    purchases, profiles = read_inputs(spark, data_dir)
    looked_up = point_in_time(purchases, profiles).select(
        "seq", "key", F.when(F.col("found"), F.col("current")).alias("asof_profile")
    )
    table = lookup_table(profiles).select(F.col("user").alias("key"), F.col("profile").alias("current_profile"))
    joined = looked_up.join(table, on="key", how="left")
    return joined.where(~F.col("asof_profile").eqNullSafe(F.col("current_profile"))).select(
        "seq", "key", "asof_profile", "current_profile"
    )


def purchase_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per user (retries count again) with the user's final profile."""
    purchases, profiles = read_inputs(spark, data_dir)
    counts = purchases.groupBy(F.col("key").alias("user")).agg(F.count(F.lit(1)).alias("purchases"))
    table = lookup_table(profiles).select("user", F.col("profile").alias("current_profile"))
    return counts.join(table, on="user", how="left")


def enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival positions between the profile version that each purchase used and the purchase."""
    purchases, profiles = read_inputs(spark, data_dir)
    versions = profiles.withColumn("value", F.when(F.col("value").isNotNull(), F.col("seq").cast("string")))
    used = F.when(F.col("found"), F.col("current").cast("bigint"))
    looked_up = point_in_time(purchases, versions).select("seq", "key", used.alias("profile_seq"))
    return looked_up.withColumn("lag", F.col("seq") - F.col("profile_seq"))


def publish_enrichment(spark: SparkSession, purchase_log_path: str, profile_log_path: str, out_dir: str) -> None:
    """Batch job: append the inner join to user-purchases-join and the left join to user-purchases-left-join.

    Each log has one folder per range of positions, so that rows can be corrected later
    without writing the whole log again.
    """
    configure(spark)
    purchases = read_log(spark, purchase_log_path).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    profiles = read_log(spark, profile_log_path).where(F.col("key").isNotNull())
    part = plan_buckets(purchases, "seq", rows_per_bucket=EVENTS_PER_RANGE).of("seq")
    # Stored for this run: both outputs take its rows and no earlier ones.
    rows = stored(left_enriched(point_in_time(purchases, profiles)).withColumn(BATCH, part), "enriched")
    for log, own in ((LEFT_LOG, rows), (INNER_LOG, rows.where(F.col("_matched")))):
        own.drop("_matched").repartition(BATCH).write.mode("append").partitionBy(BATCH).parquet(f"{out_dir}/{log}")


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The point-in-time lookup is DuckDB's ASOF join: for each purchase, the profile
# record of the same key with the greatest seq strictly below the purchase's.

ASOF_SQL = """
pur AS (SELECT seq, key, value FROM purchase_log WHERE key IS NOT NULL AND value IS NOT NULL),
prof AS (SELECT seq, key, value FROM profile_log WHERE key IS NOT NULL),
at_arrival AS (
    SELECT u.seq, u.key, u.value AS purchase, p.seq AS profile_seq, p.value AS profile
    FROM pur u ASOF LEFT JOIN prof p ON u.key = p.key AND u.seq > p.seq
),
enriched AS (
    SELECT seq, key, profile_seq IS NOT NULL AND profile IS NOT NULL AS matched,
           CASE WHEN profile_seq IS NOT NULL AND profile IS NOT NULL
                THEN 'Purchase=' || purchase || ',UserInfo=[' || profile || ']'
                ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched
    FROM at_arrival
),
live AS (
    SELECT key, value AS profile FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM prof
    ) WHERE rn = 1 AND value IS NOT NULL
)"""

ENRICHED_PURCHASES_LEFT_SQL = f"WITH {ASOF_SQL} SELECT seq, key, enriched FROM enriched"

ENRICHED_PURCHASES_INNER_SQL = f"WITH {ASOF_SQL} SELECT seq, key, enriched FROM enriched WHERE matched"

ENRICHMENT_OUTCOMES_SQL = f"""WITH {ASOF_SQL}
SELECT seq, key,
       CASE WHEN profile_seq IS NOT NULL AND profile IS NOT NULL THEN 'matched'
            WHEN profile_seq IS NOT NULL THEN 'deleted'
            WHEN key IN (SELECT key FROM prof) THEN 'not_yet'
            ELSE 'unknown' END AS outcome
FROM at_arrival"""

CURRENT_PROFILE_JOIN_SQL = f"""WITH {ASOF_SQL}
SELECT u.seq, u.key, 'Purchase=' || u.value || ',UserInfo=[' || l.profile || ']' AS enriched
FROM pur u JOIN live l ON l.key = u.key"""

CURRENT_PROFILE_LEFT_JOIN_SQL = f"""WITH {ASOF_SQL}
SELECT u.seq, u.key,
       CASE WHEN l.key IS NOT NULL THEN 'Purchase=' || u.value || ',UserInfo=[' || l.profile || ']'
            ELSE 'Purchase=' || u.value || ',UserInfo=null' END AS enriched
FROM pur u LEFT JOIN live l ON l.key = u.key"""

STALE_ENRICHMENTS_SQL = f"""WITH {ASOF_SQL}
SELECT a.seq, a.key, a.profile AS asof_profile, l.profile AS current_profile
FROM at_arrival a LEFT JOIN live l ON l.key = a.key
WHERE a.profile IS DISTINCT FROM l.profile"""

PURCHASE_COUNTS_BY_USER_SQL = f"""WITH {ASOF_SQL}
SELECT u.key AS "user", CAST(count(*) AS BIGINT) AS purchases, any_value(l.profile) AS current_profile
FROM pur u LEFT JOIN live l ON l.key = u.key GROUP BY u.key"""

ENRICHMENT_LAG_SQL = """
WITH pur AS (SELECT seq, key FROM purchase_log WHERE key IS NOT NULL AND value IS NOT NULL),
prof AS (SELECT seq, key, value FROM profile_log WHERE key IS NOT NULL)
SELECT pur.seq, pur.key,
       CASE WHEN prof.value IS NOT NULL THEN prof.seq END AS profile_seq,
       CASE WHEN prof.value IS NOT NULL THEN pur.seq - prof.seq END AS lag
FROM pur ASOF LEFT JOIN prof ON pur.key = prof.key AND pur.seq > prof.seq
"""
