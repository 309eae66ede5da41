"""Account balances over a log of JSON transactions.

Ingestion: rows stored twice with the same ``seq`` are one record; records with
a null key or value are dropped; the rest are parsed (``logfold.functions.
transactions``) into valid transactions or rejects with a reason. The account is
the record key exactly as stored; the JSON ``name`` is carried but not used for
grouping. Producer retries under a new ``seq`` count again, and there is no sign
or overdraft check.

A balance is the fold of an account's valid transactions: their number, the
64-bit sum of amounts, and the latest event time (never before the epoch, so a
late transaction cannot move it back). The final table is a partial aggregate
(hot accounts cost one row per task); the per-transaction update log runs per
(account, range of positions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions import transactions as tx
from logfold.functions.records import balance_json
from logfold.operators import merge as store
from logfold.operators.ordered import neighbour_value, plan_buckets, running_folds
from logfold.operators.sketches import distinct_counts, quantiles
from logfold.plans.words import ranked
from logfold.session import configure, storage_root
from logfold.sources.logs import TXN_LOG, midpoint_cut, read_log, read_named_log, write_log

TXNS_PER_RANGE = 1_000_000
SESSION_GAP_MS = 30 * 60 * 1000


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_named_log(spark, data_dir, TXN_LOG)


def records(log: DataFrame) -> DataFrame:
    """One row per record: copies stored under the same ``seq`` are identical rows, kept once."""
    return log.distinct()


def parsed(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Non-null records with their parsed fields and ``reason`` (null when valid).

    Same-seq copies are collapsed first unless the caller already did
    (``deduplicated``). The JSON is parsed once per record. The parsed fields
    leave through a one-row ``inline``: a filter on them (``reason``) cannot be
    pushed below it, so the optimizer does not copy the parse into the filter.
    """
    non_null = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    base = (non_null if deduplicated else records(non_null)).select("seq", "produced_at", "key", "value")
    read = tx.with_fields(base).withColumn("_instant", tx.strict_instant(F.col("_time_type"), F.col("_time_text")))
    fields = F.struct(
        F.col("seq"),
        F.col("produced_at"),
        F.col("key"),
        F.col("value"),
        tx.lenient_amount(F.col("_amount"), F.col("_amount_type"), F.col("_amount_text")).alias("amount"),
        F.col("_instant").alias("event_time"),
        tx.string_field(F.col("_name_type"), F.col("_name_text")).alias("name"),
        tx.reject_reason(F.col("value"), F.col("_p"), F.col("_amount"), F.col("_instant")).alias("reason"),
    )
    return read.select(F.inline(F.array(fields)))


def valid(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Typed valid transactions: ``seq``, ``account``, ``amount``, ``event_time``, ``name``.

    Copies stored under one seq are identical, and so are their parsed fields:
    records are parsed where they are read and the copies are collapsed on the
    narrow typed rows, so the raw JSON text never crosses a shuffle.
    """
    typed = (
        parsed(log, deduplicated=True)
        .where(F.col("reason").isNull())
        .select("seq", F.col("key").alias("account"), "amount", "event_time", "name")
    )
    return typed if deduplicated else typed.distinct()


def rejected(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Non-null records that cannot be applied: ``seq``, ``key``, ``value``, ``reason``.

    Only the rejected records are collapsed by seq, so only they are shuffled.
    """
    out = parsed(log, deduplicated=True).where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    return out if deduplicated else out.distinct()


def null_records(log: DataFrame) -> DataFrame:
    """Records dropped before parsing, with ``null_key`` or ``null_value``; copies once."""
    key, value = F.col("key"), F.col("value")
    return (
        log.where(key.isNull() | value.isNull())
        .distinct()
        .select(
            "seq",
            "produced_at",
            F.when(key.isNull(), F.lit(tx.NULL_KEY)).otherwise(F.lit(tx.NULL_VALUE)).alias("reason"),
        )
    )


def rejected_times(log: DataFrame) -> DataFrame:
    """Rejected records with their producer time and reason; copies once."""
    return (
        parsed(log, deduplicated=True)
        .where(F.col("reason").isNotNull())
        .select("seq", "produced_at", "reason")
        .distinct()
    )


def not_before_epoch(ts: Column) -> Column:
    return F.greatest(ts, F.timestamp_millis(F.lit(0)))


def balance_table(txns: DataFrame) -> DataFrame:
    """Per account: transaction count, 64-bit balance and latest event time (not before the epoch)."""
    return txns.groupBy("account").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("bigint").alias("balance"),
        not_before_epoch(F.max("event_time")).alias("last_updated"),
    )


def balance_records(table: DataFrame) -> DataFrame:
    """Balances as account-balances log records: the account as key, compact JSON as value."""
    return table.select(
        F.col("account").alias("key"),
        balance_json(F.col("transaction_count"), F.col("balance"), F.col("last_updated")).alias("value"),
    )


def running_balances(txns: DataFrame, log: DataFrame) -> DataFrame:
    ranges = plan_buckets(log, "seq", rows_per_bucket=TXNS_PER_RANGE)
    out = running_folds(
        txns,
        keys=["account"],
        order=["seq"],
        buckets=ranges,
        folds={
            "transaction_count": ("count", F.lit(1)),
            "balance": ("sum", F.col("amount")),
            "_latest": ("max", F.col("event_time")),
        },
    )
    return out.select(
        "seq",
        "account",
        F.col("transaction_count").cast("bigint"),
        F.col("balance").cast("bigint"),
        not_before_epoch(F.col("_latest")).alias("last_updated"),
    )


# ---------------------------------------------------------------- queries


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log parsed into typed, validated transactions, one per record."""
    return valid(read_transactions(spark, data_dir))


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined transaction records with the first reason that applies."""
    return rejected(read_transactions(spark, data_dir))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: number of valid transactions, balance and latest transaction time."""
    return balance_table(ingest_transactions(spark, data_dir))


def account_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's new balance after every valid transaction, in arrival order."""
    log = read_transactions(spark, data_dir)
    return running_balances(valid(log), log)


def balances_as_of(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Balances as they stood after arrival position ``cut`` (default: middle of the log)."""
    log = read_transactions(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(log)
    return balance_table(valid(log.where(F.col("seq") <= F.lit(cut))))


def balance_at_time(spark: SparkSession, data_dir: str, at: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Balances at an instant of transaction time; late records count at their own time."""
    return balance_table(ingest_transactions(spark, data_dir).where(F.col("event_time") <= F.lit(at).cast("timestamp")))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statement by transaction time: day totals and the closing balance of each day."""
    days = (
        ingest_transactions(spark, data_dir)
        .groupBy("account", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("bigint").alias("amount_sum"))
    )
    # One row per (account, day): a window over an account's days, not its transactions.
    to_date = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("*", F.sum("amount_sum").over(to_date).cast("bigint").alias("closing_balance"))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose time is before the latest time of the account's earlier arrivals."""
    log = read_transactions(spark, data_dir)
    ranges = plan_buckets(log, "seq", rows_per_bucket=TXNS_PER_RANGE)
    prior = running_folds(
        valid(log),
        keys=["account"],
        order=["seq"],
        buckets=ranges,
        folds={"prior_max": ("max", F.col("event_time"))},
        inclusive=False,
    )
    return prior.where(F.col("event_time") < F.col("prior_max")).select(
        "seq",
        "account",
        "event_time",
        "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("event_time")).alias("lag_ms"),
    )


def producer_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records re-sent by the producer: same key, value and producer time under several positions."""
    log = read_transactions(spark, data_dir)
    recs = records(log.where(F.col("key").isNotNull() & F.col("value").isNotNull()))
    return (
        recs.groupBy("key", "value", "produced_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
        .where(F.col("copies") >= 2)
        .select(F.col("key").alias("account"), "value", "produced_at", "copies", "first_seq")
    )


def name_mismatch_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose valid transactions name more than one holder."""
    named = ingest_transactions(spark, data_dir).where(F.col("name").isNotNull())
    per_name = named.groupBy("account", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("account")
        .agg(
            F.array_sort(F.collect_list("name")).alias("names"),
            F.sum("_n").cast("bigint").alias("named"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .where(F.col("_distinct") >= 2)
        .drop("_distinct")
    )


def export_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final balances in the shape of the account-balances log."""
    return balance_records(account_balances(spark, data_dir))


def balance_upsert(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Merge transactions after ``cut`` into a stored balance table built as of ``cut``."""
    log = read_transactions(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(log)
    path = store.new_store(spark, "balance_store")
    store.create(balance_table(valid(log.where(F.col("seq") <= F.lit(cut)))), path, through=cut)
    merge_balances(spark, path, log)
    return store.read(spark, path).select("account", "transaction_count", "balance", "last_updated")


def merge_balances(spark: SparkSession, path: str, log: DataFrame) -> int:
    """Upsert the transactions newer than the stored table's last merge; keep rejected ones beside the table."""
    return store.merge(
        spark,
        path,
        log,
        keys=["account"],
        changes=lambda new: balance_table(valid(new)),
        combine=lambda old, new: [
            (F.coalesce(old("transaction_count"), F.lit(0)) + F.coalesce(new("transaction_count"), F.lit(0)))
            .cast("bigint")
            .alias("transaction_count"),
            (F.coalesce(old("balance"), F.lit(0)) + F.coalesce(new("balance"), F.lit(0))).cast("bigint").alias("balance"),
            F.greatest(old("last_updated"), new("last_updated")).alias("last_updated"),
        ],
        rejects=rejected,
    )


def transaction_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per account by transaction time, split by gaps over 30 minutes.

    Two ordered passes (previous time, then session start) read the typed
    transactions four times, so they are parsed once and checkpointed to the
    shared storage folder. Time ranges divide the span that holds nearly all of
    the transactions, so a few times far outside it leave the others as spread
    as they were.
    """
    storage_root(spark)
    txns = (
        ingest_transactions(spark, data_dir)
        .select("seq", "account", "amount", "event_time", F.unix_millis("event_time").alias("_t"))
        .checkpoint(eager=True)
    )
    ranges = plan_buckets(txns, "_t", rows_per_bucket=TXNS_PER_RANGE, outliers=0.001)
    order = ["_t", "seq"]
    with_prev = neighbour_value(
        txns,
        keys=["account"],
        order=order,
        order_key=F.struct("_t", "seq"),
        buckets=ranges,
        value=F.col("_t"),
        name="_prev_t",
        bucket_on="_t",
    )
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > SESSION_GAP_MS), F.col("_t"))
    )
    marked = running_folds(
        starts, keys=["account"], order=order, buckets=ranges, folds={"_session": ("max", F.col("_start"))}, bucket_on="_t"
    )
    return marked.groupBy("account", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("bigint").alias("amount_sum"),
    ).drop("_session")


def top_accounts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most valid transactions; ties by account."""
    table = account_balances(spark, data_dir).select("account", "transaction_count", "balance")
    return ranked(table, [F.desc("transaction_count"), F.asc("account")], n)


def balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final balances."""
    probabilities = [0.5, 0.9, 0.99]
    table = account_balances(spark, data_dir)
    q = table.agg(quantiles(F.col("balance"), probabilities).alias("_q"))
    rows = F.array(
        *[F.struct(F.lit(p).cast("double").alias("q"), F.col("_q")[i].cast("bigint").alias("balance")) for i, p in enumerate(probabilities)]
    )
    return q.select(F.inline(rows))


def txn_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON value types found in transaction objects, with the number of records.

    Records are parsed where they are read; copies stored under one seq are
    collapsed on the narrow (seq, field, type) rows.
    """
    log = read_transactions(spark, data_dir)
    objects = (
        log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select("seq", "value", tx.parse_variant(F.col("value")).alias("_p"))
        .where(tx.is_object(F.col("value"), F.col("_p")))
    )
    fields = objects.select(
        "seq",
        F.explode(F.col("_p").try_cast("map<string,variant>")).alias("field", "_v"),
        # Field text as written; rebuilding the map keeps the last of repeated fields.
        F.map_from_entries(F.map_entries(F.from_json("value", "map<string,string>"))).alias("_raw"),
    )
    kind = tx.variant_type(F.col("_v"))
    raw = F.try_element_at(F.col("_raw"), F.col("field"))
    json_type = (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(raw.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )
    per_record = fields.select("seq", "field", json_type.alias("type")).distinct()
    return per_record.groupBy("field", "type").agg(F.count(F.lit(1)).alias("records"))


def replayed_txn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored more than once under the same position (replays that apply once)."""
    log = read_transactions(spark, data_dir)
    # Rows sharing a seq are identical, so grouping by (seq, key, value) groups by seq.
    return (
        log.groupBy("seq", "key", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def daily_active_accounts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts with a valid transaction per UTC day of transaction time."""
    txns = ingest_transactions(spark, data_dir).withColumn("day", F.to_date("event_time"))
    return distinct_counts(txns, "account", by=["day"]).select("day", F.col("estimate").alias("accounts"))


def hourly_volume(txns: DataFrame) -> DataFrame:
    """Valid transactions per UTC hour of transaction time: count, sum and distinct accounts."""
    per_account = txns.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "account").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")
    )
    return per_account.groupBy("window_start").agg(
        F.sum("_n").cast("bigint").alias("transactions"),
        F.sum("_sum").cast("bigint").alias("amount_sum"),
        F.count(F.lit(1)).alias("accounts"),
    )


def publish_balances(spark: SparkSession, txn_log_path: str, out_dir: str) -> None:
    """Batch job: quarantine rejects, write typed transactions, the balance table and the output log."""
    configure(spark)
    log = read_log(spark, txn_log_path)
    rejected(log).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    valid(log).write.mode("overwrite").parquet(f"{out_dir}/transactions")
    balance_table(spark.read.parquet(f"{out_dir}/transactions")).write.mode("overwrite").parquet(
        f"{out_dir}/balances"
    )
    balance_records(spark.read.parquet(f"{out_dir}/balances")).write.mode("overwrite").parquet(
        f"{out_dir}/account-balances"
    )


def publish_balance_updates(spark: SparkSession, txn_log_path: str, out_dir: str) -> None:
    """Batch job: quarantine rejects, and append each account's balance after every valid transaction."""
    configure(spark)
    log = read_log(spark, txn_log_path)
    rejected(log).write.mode("overwrite").parquet(f"{out_dir}/updates/balance-rejects")
    write_log(running_balances(valid(log), log), f"{out_dir}/updates/account-balances")


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# DuckDB's JSON lookup returns the first of repeated fields, so fields are
# listed with json_each and the last occurrence of each name is kept. Casting
# a double to an integer rounds in DuckDB, so decimals are truncated first.

TXN_PARSE_SQL = r"""
records AS (SELECT DISTINCT seq, produced_at, key, value FROM txn_log),
nonnull AS (SELECT * FROM records WHERE key IS NOT NULL AND value IS NOT NULL),
objects AS (
    SELECT seq, produced_at, key, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM nonnull
),
-- The CASE keeps json_each away from text that is not a JSON object.
valid_objects AS (SELECT seq, CASE WHEN is_object THEN value ELSE '{}' END AS value FROM objects WHERE is_object),
entries AS (
    SELECT o.seq, e.key AS field, e.value AS raw, e.type AS jtype,
           row_number() OVER (PARTITION BY o.seq, e.key ORDER BY e.id DESC) AS rn
    FROM valid_objects o, json_each(o.value) e
),
last_entries AS (SELECT seq, field, raw, jtype FROM entries WHERE rn = 1),
fields AS (
    SELECT seq,
           max(CASE WHEN field = 'amount' THEN jtype END) AS amount_type,
           max(CASE WHEN field = 'amount' THEN raw END) AS amount_raw,
           max(CASE WHEN field = 'time' THEN jtype END) AS time_type,
           max(CASE WHEN field = 'time' AND jtype = 'VARCHAR' THEN raw ->> '$' END) AS time_text,
           max(CASE WHEN field = 'name' AND jtype = 'VARCHAR' THEN raw ->> '$' END) AS name
    FROM last_entries GROUP BY seq
),
typed AS (
    SELECT o.seq, o.produced_at, o.key, o.value, o.is_object, f.amount_type, f.name,
           CASE WHEN f.amount_type = 'VARCHAR' THEN coalesce(
                    CASE WHEN regexp_full_match(f.amount_raw ->> '$', '[+-]?[0-9]+')
                         THEN TRY_CAST(f.amount_raw ->> '$' AS BIGINT) END, 0)
                WHEN f.amount_type = 'BOOLEAN' THEN CASE WHEN f.amount_raw = 'true' THEN 1 ELSE 0 END
                WHEN f.amount_type IN ('UBIGINT', 'BIGINT') THEN coalesce(TRY_CAST(f.amount_raw AS BIGINT), 0)
                WHEN f.amount_type = 'DOUBLE' THEN coalesce(TRY_CAST(trunc(TRY_CAST(f.amount_raw AS DOUBLE)) AS BIGINT), 0)
                ELSE 0 END AS amount,
           CASE WHEN regexp_full_match(f.time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                     AND substr(f.time_text, 12, 2) < '24'
                THEN TRY_CAST(substr(f.time_text, 1, 19) AS TIMESTAMP)
                     + to_milliseconds(CAST(substr(rpad(regexp_extract(f.time_text, '\.([0-9]+)', 1), 3, '0'), 1, 3) AS INTEGER))
           END AS event_time
    FROM objects o LEFT JOIN fields f ON f.seq = o.seq
),
parsed AS (
    SELECT *, CASE WHEN NOT is_object THEN 'bad_json'
                   WHEN amount_type IS NULL THEN 'no_amount'
                   WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM typed
),
valid AS (SELECT seq, key AS account, CAST(amount AS BIGINT) AS amount, event_time, name FROM parsed WHERE reason IS NULL)"""

_BALANCES_SELECT = """
SELECT account, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(event_time), TIMESTAMP '1970-01-01 00:00:00') AS last_updated
FROM valid GROUP BY account"""

INGEST_TRANSACTIONS_SQL = f"WITH {TXN_PARSE_SQL} SELECT seq, account, amount, event_time, name FROM valid"

TRANSACTION_REJECTS_SQL = f"WITH {TXN_PARSE_SQL} SELECT seq, key, value, reason FROM parsed WHERE reason IS NOT NULL"

ACCOUNT_BALANCES_SQL = f"WITH {TXN_PARSE_SQL} {_BALANCES_SELECT}"

ACCOUNT_BALANCE_UPDATES_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT seq, account,
       CAST(count(*) OVER w AS BIGINT) AS transaction_count,
       CAST(sum(amount) OVER w AS BIGINT) AS balance,
       greatest(max(event_time) OVER w, TIMESTAMP '1970-01-01 00:00:00') AS last_updated
FROM valid WINDOW w AS (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING)"""

BALANCES_AS_OF_SQL = f"""WITH cut AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS s FROM txn_log),
{TXN_PARSE_SQL.replace("FROM txn_log", "FROM txn_log WHERE seq <= (SELECT s FROM cut)")} {_BALANCES_SELECT}"""

DAILY_BALANCES_SQL = f"""WITH {TXN_PARSE_SQL},
days AS (
    SELECT account, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS transactions,
           CAST(sum(amount) AS BIGINT) AS amount_sum
    FROM valid GROUP BY ALL
)
SELECT account, day, transactions, amount_sum,
       CAST(sum(amount_sum) OVER (PARTITION BY account ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM days"""

LATE_TRANSACTIONS_SQL = f"""WITH {TXN_PARSE_SQL},
prior AS (
    SELECT *, max(event_time) OVER (PARTITION BY account ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM valid
)
SELECT seq, account, event_time, prior_max, epoch_ms(prior_max) - epoch_ms(event_time) AS lag_ms
FROM prior WHERE event_time < prior_max"""

PRODUCER_DUPLICATE_TRANSACTIONS_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT key AS account, value, timezone('UTC', produced_at) AS produced_at,
       CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq
FROM nonnull GROUP BY key, value, produced_at HAVING count(*) >= 2"""

NAME_MISMATCH_ACCOUNTS_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT account, list_sort(list(DISTINCT name)) AS names, CAST(count(*) AS BIGINT) AS named
FROM valid WHERE name IS NOT NULL GROUP BY account HAVING count(DISTINCT name) >= 2"""

_RECORDS_SELECT = """
SELECT account AS key,
       '{"transactionCount":' || transaction_count || ',"balance":' || balance || ',"lastUpdated":"'
       || strftime(last_updated, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_ms(last_updated) % 1000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_ms(last_updated) % 1000 AS VARCHAR), 3, '0') END
       || 'Z"}' AS value
FROM balances"""

EXPORT_BALANCES_SQL = f"WITH {TXN_PARSE_SQL}, balances AS ({_BALANCES_SELECT}) {_RECORDS_SELECT}"

BALANCE_UPDATE_RECORDS_SQL = f"WITH balances AS ({ACCOUNT_BALANCE_UPDATES_SQL}) {_RECORDS_SELECT}"

TRANSACTION_SESSIONS_SQL = f"""WITH {TXN_PARSE_SQL},
gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) > 1800000 THEN 1 ELSE 0 END AS starts
    FROM valid WINDOW w AS (PARTITION BY account ORDER BY event_time, seq)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY account ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT account, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM numbered GROUP BY account, session"""

TOP_ACCOUNTS_SQL = f"""WITH {TXN_PARSE_SQL}, balances AS ({_BALANCES_SELECT})
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, account) AS INTEGER) AS rank,
       account, transaction_count, balance
FROM balances ORDER BY transaction_count DESC, account LIMIT 10"""

TXN_FIELD_PROFILE_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT field,
       CASE WHEN jtype = 'VARCHAR' THEN 'string' WHEN jtype = 'BOOLEAN' THEN 'boolean'
            WHEN jtype = 'NULL' THEN 'null' WHEN jtype = 'ARRAY' THEN 'array' WHEN jtype = 'OBJECT' THEN 'object'
            WHEN regexp_full_match(raw, '-?[0-9]+') THEN 'integer' ELSE 'decimal' END AS type,
       CAST(count(*) AS BIGINT) AS records
FROM last_entries GROUP BY ALL"""

REPLAYED_TXN_ROWS_SQL = """
SELECT seq, key, value, CAST(count(*) AS BIGINT) AS copies
FROM txn_log GROUP BY seq, key, value HAVING count(*) > 1"""

DAILY_ACTIVE_ACCOUNTS_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM valid GROUP BY ALL"""

HOURLY_TRANSACTION_VOLUME_SQL = f"""WITH {TXN_PARSE_SQL}
SELECT date_trunc('hour', event_time) AS window_start, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS BIGINT) AS amount_sum, CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM valid GROUP BY ALL"""
