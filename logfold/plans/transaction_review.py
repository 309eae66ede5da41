"""Reviews of the transaction log: overdrafts, lateness, and rejected records that can be repaired.

The balance jobs neither stop an account from falling below zero nor apply a record whose
time is written in another notation. These jobs show the first and mend the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions import transactions as tx
from logfold.operators.ordered import plan_buckets, running_folds
from logfold.plans.balances import (
    TXN_PARSE_SQL, TXNS_PER_RANGE, ingest_transactions, running_balances, transaction_rejects,
)
from logfold.session import stored

HOUR_MS = 60 * 60 * 1000


def overdraft_periods(updates: DataFrame) -> DataFrame:
    """Unbroken runs of one account's ``updates`` (``seq``, ``account``, ``balance``) below zero.

    All updates of a run have as many updates at or above zero before them, and so has the
    one that ends it. That number is carried over ranges of positions, so an account's
    history is never in one task.
    """
    covered = F.when(F.col("balance") >= 0, 1)
    ranges = plan_buckets(updates, "seq", rows_per_bucket=TXNS_PER_RANGE)
    runs = running_folds(updates, ["account"], ["seq"], ranges, {"_run": ("count", covered)}, inclusive=False)
    below = F.col("balance") < 0
    return (
        runs.groupBy("account", "_run")
        .agg(
            F.min(F.when(below, F.col("seq"))).alias("from_seq"),
            F.max(F.when(~below, F.col("seq"))).alias("to_seq"),
            F.count_if(below).alias("transactions"),
            F.min("balance").alias("lowest_balance"),
        )
        .where(F.col("transactions") > 0)
        .drop("_run")
    )


def hours_behind(txns: DataFrame) -> DataFrame:
    """Transactions and their amounts by whole hours behind the newest one that arrived before.

    The newest time so far is a running maximum over the whole log. It is found per range
    of positions, so no task sorts the log.
    """
    ranges = plan_buckets(txns, "seq", rows_per_bucket=TXNS_PER_RANGE)
    latest = {"_latest": ("max", F.col("event_time"))}
    seen = running_folds(txns.select("seq", "amount", "event_time"), [], ["seq"], ranges, latest, inclusive=False)
    lag = F.coalesce(F.unix_millis("_latest") - F.unix_millis("event_time"), F.lit(0))
    hours = F.floor(F.greatest(lag, F.lit(0)) / HOUR_MS)
    return seen.groupBy(hours.alias("hours_behind")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("bigint").alias("amount_sum")
    )


def repaired(rejects: DataFrame) -> DataFrame:
    """Transactions among ``rejects`` (``seq``, ``key``, ``value``, ``reason``) whose time is an instant in another notation."""
    late = tx.with_fields(rejects.where(F.col("reason") == tx.BAD_TIME))
    # A one-row inline keeps the filter below from repeating the parse.
    fields = F.struct(
        "seq",
        F.col("key").alias("account"),
        tx.lenient_amount(F.col("_amount"), F.col("_amount_type"), F.col("_amount_text")).alias("amount"),
        tx.lenient_instant(F.col("_time_type"), F.col("_time_text")).alias("event_time"),
        tx.string_field(F.col("_name_type"), F.col("_name_text")).alias("name"),
    )
    return late.select(F.inline(F.array(fields))).where(F.col("event_time").isNotNull())


# ---------------------------------------------------------------- queries


def overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an account's running balance was below zero."""
    txns = stored(ingest_transactions(spark, data_dir), "transactions")
    updates = running_balances(txns, txns).select("seq", "account", "balance")
    return overdraft_periods(stored(updates, "balances")).select(
        "account", "from_seq", "to_seq", "transactions", "lowest_balance"
    )


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far transactions run behind the newest one seen, to choose a stream's watermark."""
    return hours_behind(stored(ingest_transactions(spark, data_dir), "transactions"))


def repair_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined transactions whose time is a clear instant after all."""
    return repaired(transaction_rejects(spark, data_dir))


def publish_repairs(spark: SparkSession, published_dir: str) -> None:
    """Batch job: split the quarantine of ``balances.publish_balances`` into repaired transactions and the rest.

    ``repaired`` has the form of ``transactions`` and is read beside it; ``quarantine`` holds what
    stays rejected. Both follow from ``rejects``, which is left as it is, so a record is in
    exactly one of them however often the job runs.
    """
    rejects = spark.read.parquet(f"{published_dir}/rejects")
    repaired(rejects).write.mode("overwrite").parquet(f"{published_dir}/repaired")
    moved = spark.read.parquet(f"{published_dir}/repaired").select("seq")
    rejects.join(moved, "seq", "left_anti").write.mode("overwrite").parquet(f"{published_dir}/quarantine")


# ---------------------------------------------------------------- reference SQL (DuckDB)

OVERDRAFTS_SQL = f"""WITH {TXN_PARSE_SQL},
updates AS (
    SELECT seq, account, sum(amount) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS balance FROM valid
),
marked AS (
    SELECT *, lead(seq) OVER w AS next_seq,
           row_number() OVER w - row_number() OVER (PARTITION BY account, balance < 0 ORDER BY seq) AS run
    FROM updates WINDOW w AS (PARTITION BY account ORDER BY seq)
)
SELECT account, min(seq) AS from_seq, CASE WHEN count(next_seq) = count(*) THEN max(next_seq) END AS to_seq,
       CAST(count(*) AS BIGINT) AS transactions, CAST(min(balance) AS BIGINT) AS lowest_balance
FROM marked WHERE balance < 0 GROUP BY account, run"""

WATERMARK_SIZING_SQL = f"""WITH {TXN_PARSE_SQL},
behind AS (
    SELECT amount, epoch_ms(max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                   - epoch_ms(event_time) AS lag
    FROM valid
)
SELECT CAST(greatest(coalesce(lag, 0), 0) // 3600000 AS BIGINT) AS hours_behind,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM behind GROUP BY 1"""

REPAIR_REJECTED_TRANSACTIONS_SQL = rf"""WITH {TXN_PARSE_SQL},
times AS (
    SELECT p.seq, p.key AS account, CAST(p.amount AS BIGINT) AS amount, p.name, e.jtype,
           e.raw ->> '$' AS t, right(e.raw ->> '$', 6) AS zone
    FROM parsed p JOIN last_entries e ON e.seq = p.seq AND e.field = 'time'
    WHERE p.reason = 'bad_time'
),
instants AS (
    SELECT *, CASE
        WHEN jtype = 'VARCHAR' AND substr(t, 12, 2) < '24' AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?(Z|[+-](((0[0-9]|1[0-7]):[0-5][0-9])|18:00))')
        THEN TRY_CAST(replace(substr(t, 1, 19), 'T', ' ') AS TIMESTAMP)
             + to_milliseconds(CAST(substr(rpad(regexp_extract(t, '\.([0-9]+)', 1), 3, '0'), 1, 3) AS INTEGER))
             - CASE WHEN t LIKE '%Z' THEN INTERVAL 0 MINUTE
                    ELSE to_minutes(CAST(zone[1] || '1' AS INTEGER) * (60 * CAST(zone[2:3] AS INTEGER) + CAST(zone[5:6] AS INTEGER))) END
        WHEN jtype IN ('UBIGINT', 'BIGINT') AND TRY_CAST(t AS BIGINT) BETWEEN 0 AND 253402300799999
        THEN epoch_ms(CAST(t AS BIGINT)) END AS event_time
    FROM times
)
SELECT seq, account, amount, event_time, name FROM instants WHERE event_time IS NOT NULL"""
