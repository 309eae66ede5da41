"""Data quality: how many records each job drops, filters or quarantines, and why.

Each record gets the first reason that applies, with the same rules the jobs
use, so the counts reconcile with the jobs' inputs and outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.votes import vote_reason
from logfold.plans import balances
from logfold.plans.balances import TXN_PARSE_SQL
from logfold.plans.words import fold_case_sql
from logfold.session import configure
from logfold.sources.logs import LINE_LOG, PROFILE_LOG, PURCHASE_LOG, TXN_LOG, VOTE_LOG, read_named_log


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dropped, filtered or quarantined record: ``log``, ``reason``, ``produced_at``."""
    configure(spark)
    key, value = F.col("key"), F.col("value")
    lines = read_named_log(spark, data_dir, LINE_LOG)
    votes = read_named_log(spark, data_dir, VOTE_LOG)
    txns = read_named_log(spark, data_dir, TXN_LOG)
    profiles = read_named_log(spark, data_dir, PROFILE_LOG)
    purchases = read_named_log(spark, data_dir, PURCHASE_LOG)

    def tagged(log_name: str, records: DataFrame, reason: Column) -> DataFrame:
        return records.select(F.lit(log_name).alias("log"), reason.alias("reason"), "produced_at").where(
            F.col("reason").isNotNull()
        )

    parts = [
        tagged(LINE_LOG, lines, F.when(value.isNull(), F.lit("null_value"))),
        tagged(VOTE_LOG, votes, vote_reason(value)),
        tagged(TXN_LOG, balances.null_records(txns), F.col("reason")),
        tagged(TXN_LOG, balances.rejected_times(txns), F.col("reason")),
        tagged(PROFILE_LOG, profiles, F.when(key.isNull(), F.lit("null_key"))),
        tagged(PURCHASE_LOG, purchases, F.when(key.isNull(), F.lit("null_key")).when(value.isNull(), F.lit("null_value"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dropped_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dropped, filtered or quarantined, per log and reason."""
    return dropped_records(spark, data_dir).groupBy("log", "reason").agg(F.count(F.lit(1)).alias("records"))


def dropped_records_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped, filtered or quarantined records per log, UTC hour of producer time and reason.

    The hourly view of ``dropped_record_summary``: it shows when bad records
    arrive, so a producer fault shows up as a spike in one hour and one reason.
    """
    return (
        dropped_records(spark, data_dir)
        .groupBy("log", F.date_trunc("hour", "produced_at").alias("hour"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VOTE_REASONS_SQL = f"""
trimmed AS (SELECT value, produced_at, rtrim(value, ',') AS body FROM vote_log),
vote_reasons AS (
    SELECT produced_at, CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT contains(value, ',') THEN 'no_comma'
                WHEN NOT contains(body, ',') THEN 'missing_field'
                WHEN {fold_case_sql("split_part(body, ',', 2)")} NOT IN ('green', 'blue', 'red')
                THEN 'color_not_allowed' END AS reason
    FROM trimmed
)"""

_DROPPED_SQL = f"""WITH {TXN_PARSE_SQL}, {_VOTE_REASONS_SQL},
dropped AS (
    SELECT 'line_log' AS log, 'null_value' AS reason, produced_at FROM line_log WHERE value IS NULL
    UNION ALL
    SELECT 'vote_log', reason, produced_at FROM vote_reasons WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'txn_log', CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_value' END, produced_at
    FROM records WHERE key IS NULL OR value IS NULL
    UNION ALL
    SELECT 'txn_log', reason, produced_at FROM parsed WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'profile_log', 'null_key', produced_at FROM profile_log WHERE key IS NULL
    UNION ALL
    SELECT 'purchase_log', CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_value' END, produced_at
    FROM purchase_log WHERE key IS NULL OR value IS NULL
)"""

DROPPED_RECORD_SUMMARY_SQL = f"""{_DROPPED_SQL}
SELECT log, reason, CAST(count(*) AS BIGINT) AS records FROM dropped GROUP BY log, reason"""

DROPPED_RECORDS_BY_HOUR_SQL = f"""{_DROPPED_SQL}
SELECT log, date_trunc('hour', timezone('UTC', produced_at)) AS hour, reason, CAST(count(*) AS BIGINT) AS records
FROM dropped GROUP BY ALL"""
