"""Restartable streaming jobs over keyed logs arriving as Parquet files.

Each ``run_*`` function is a job's entry point: it takes the input folder (and
log name) or any stream in the form of a log, such as a Kafka topic's, an output folder and a checkpoint folder, starts the streaming
queries and returns them. Progress and state live in the checkpoint, so
stopping a job and starting it again with the same folders resumes where it
stopped: no record is applied twice and none is skipped. Outputs go through the
exactly-once sinks of ``logfold.streaming.sinks``.

Final tables (counts, balances) use Spark's streaming aggregation in update
mode. Per-record update logs never coalesce two updates of a key into one; read
them with ``logfold.streaming.updates.final_updates``, which takes each update as
last stated after late records.
Nothing here uses a watermark or a state timeout: no record is dropped for
lateness, so state grows with the number of keys (use the RocksDB state store).

The ``(spark, data_dir)`` functions at the bottom run a job to completion over
one data set (``availableNow`` trigger) in fresh folders under the shared
storage root, and return its final output as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from logfold.functions.records import balance_json, long_be_bytes
from logfold.plans import balances, colors, words
from logfold.operators.ordered import plan_buckets, running_folds
from logfold.plans.enrichment import INNER_LOG, LEFT_LOG, left_enriched
from logfold.session import configure, fresh_folder
from logfold.sources.logs import LINE_LOG, PROFILE_LOG, PURCHASE_LOG, TXN_LOG, VOTE_LOG, stream_log
from logfold.sources.topics import identity_headers
from logfold.streaming import sinks, state
from logfold.streaming.updates import final_updates, update_writer

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(key, None) or "HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _start(df: DataFrame, mode: str, writer, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", f"{checkpoint}/{name}")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def _stateful(df: DataFrame, keys: list[str], func, out_schema: str, state_schema: str) -> DataFrame:
    return df.groupBy(*keys).applyInPandasWithState(
        func, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------- word counts


def run_word_count_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = LINE_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Word counts kept in durable state; updated counts per trigger to ``word-count-output``."""
    _prepare(spark)
    lines = stream_log(spark, source, name, max_files_per_trigger)
    counts = words.word_table(words.tokens(lines)).select(
        "word", "count", long_be_bytes(F.col("count")).alias("value")
    )
    return [
        _start(counts, "update", sinks.batch_writer(f"{output}/word-count-output"), checkpoint, "counts", once),
        _start(words.rejected_lines(lines), "append", sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once),
    ]


def final_word_counts(spark: SparkSession, output: str) -> DataFrame:
    updates = sinks.read_output(spark, f"{output}/word-count-output", "word string, count bigint, value binary")
    return sinks.latest_per_key(updates.drop("value"), ["word"])


WORD_UPDATES = "seq bigint, pos int, word string, count bigint"


def _word_totals(tokens: DataFrame) -> DataFrame:
    last = F.max(F.struct("seq", "pos"))
    totals = tokens.groupBy("word").agg(last.alias("_last"), F.sum("count").alias("count"))
    return totals.select("_last.seq", "_last.pos", "word", "count")


def _word_updates(tokens: DataFrame) -> DataFrame:
    tokens = tokens.withColumnRenamed("count", "_n")
    folds = {"count": ("sum", F.col("_n"))}
    return running_folds(tokens, ["word"], ["seq", "pos"], plan_buckets(tokens), folds).drop("_n")


def run_word_update_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = LINE_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """One running-count update per token, never coalesced, to ``word-count-output``."""
    _prepare(spark)
    lines = stream_log(spark, source, name, max_files_per_trigger)
    tokens = words.tokens(lines).select("seq", "pos", "word", F.lit(1).cast("bigint").alias("count"))
    writer = update_writer(output, f"{output}/word-count-output", WORD_UPDATES, _word_totals, _word_updates)
    return [
        _start(tokens, "append", writer, checkpoint, "updates", once),
        _start(words.rejected_lines(lines), "append", sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once),
    ]


# ---------------------------------------------------------------- colors


def _vote_deltas(votes: DataFrame) -> DataFrame:
    return _stateful(colors.accepted(votes), ["user"], state.vote_changes, state.DELTA_OUT, state.VOTE_STATE)


def run_color_count_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = VOTE_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Users per color with retraction: per-user current color in state, then summed deltas per color."""
    _prepare(spark)
    votes = stream_log(spark, source, name, max_files_per_trigger)
    counts = _vote_deltas(votes).groupBy("color").agg(F.sum("delta").cast("bigint").alias("count"))
    counts = counts.select("color", "count", long_be_bytes(F.col("count")).alias("value"))
    return [
        _start(counts, "update", sinks.batch_writer(f"{output}/favorite-color-output"), checkpoint, "counts", once),
        _start(colors.rejected(votes), "append", sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once),
    ]


def final_color_counts(spark: SparkSession, output: str) -> DataFrame:
    updates = sinks.read_output(spark, f"{output}/favorite-color-output", "color string, count bigint, value binary")
    return sinks.latest_per_key(updates.drop("value"), ["color"])


STAGED = "seq bigint, user string, color string"
VOTE_CHANGES = "seq bigint, user string, old_color string, new_color string"


def run_vote_staging_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = VOTE_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Accepted votes, by user, to the durable log ``favorite-color-intermediary``; others to ``rejects``.

    The log lists its finished files, so a reader sees no part of a batch that was stopped.
    """
    _prepare(spark)
    votes = stream_log(spark, source, name, max_files_per_trigger)
    writer = colors.accepted(votes).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/staging")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return [
        writer.start(f"{output}/favorite-color-intermediary"),
        _start(colors.rejected(votes), "append", sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once),
    ]


def run_staged_color_stream(
    spark: SparkSession, staged: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Each user's change of color to ``vote-changes`` and the color counts to ``color-counts``.

    Reads nothing but the log of accepted votes in ``staged``. Each batch writes the whole small
    table of counts: that of the batch before, with its own changes added.
    """
    _prepare(spark)
    reader = spark.readStream.schema(STAGED)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = _stateful(reader.parquet(staged), ["user"], state.vote_changes, state.DELTA_OUT, state.VOTE_STATE)
    counts_path = f"{output}/color-counts"

    def write(deltas: DataFrame, batch_id: int) -> None:
        deltas.persist()
        try:
            color = lambda sub: F.max(F.when(F.col("sub") == sub, F.col("color")))
            pairs = deltas.groupBy("seq", "user").agg(color(0).alias("old_color"), color(1).alias("new_color"))
            sinks.write_batch(pairs, f"{output}/vote-changes", batch_id)
            before = staged_color_counts(deltas.sparkSession, output, batch_id)
            added = before.unionByName(deltas.select("color", F.col("delta").cast("bigint").alias("count")))
            sinks.write_batch(added.groupBy("color").agg(F.sum("count").alias("count")), counts_path, batch_id)
        finally:
            deltas.unpersist()

    return [_start(changes, "append", write, checkpoint, "changes", once)]


def staged_color_counts(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The color counts after the last micro-batch, or after the last one ``before`` the given one."""
    tables = sinks.read_output(spark, f"{output}/color-counts", "color string, count bigint")
    if before is not None:
        tables = tables.where(F.col(sinks.BATCH) < before)
    last = tables.agg(F.max(sinks.BATCH)).first()[0]
    return tables.where(F.col(sinks.BATCH) == F.lit(last)).drop(sinks.BATCH)


COLOR_UPDATES = "seq bigint, sub int, color string, count bigint"


def run_color_update_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = VOTE_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Every retraction and addition with the color's new count, one row per change.

    A late vote restates the updates after it.
    """
    _prepare(spark)
    votes = stream_log(spark, source, name, max_files_per_trigger)
    writer = update_writer(
        output, f"{output}/favorite-color-output", "seq bigint, user string, color string",
        summarize=lambda staged: colors.current(staged).select("seq", "user", "color"),
        updates=colors.running_counts,
    )
    return [
        _start(colors.accepted(votes), "append", writer, checkpoint, "updates", once),
        _start(colors.rejected(votes), "append", sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once),
    ]


# ---------------------------------------------------------------- balances


def _valid_stream(log: DataFrame) -> DataFrame:
    """Valid transactions of a stream; a record stored twice under one seq applies once."""
    return balances.valid(log.dropDuplicates(["seq"]), deduplicated=True)


def run_account_balance_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = TXN_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Balances kept in durable state, published as JSON to ``account-balances`` per trigger."""
    _prepare(spark)
    log = stream_log(spark, source, name, max_files_per_trigger)
    table = balances.balance_table(_valid_stream(log))
    published = table.select(
        "account", "transaction_count", "balance", "last_updated",
        balance_json(F.col("transaction_count"), F.col("balance"), F.col("last_updated")).alias("value"),
    )
    return [
        _start(published, "update", sinks.batch_writer(f"{output}/account-balances"), checkpoint, "balances", once),
        _start(
            balances.rejected(log.dropDuplicates(["seq"]), deduplicated=True), "append",
            sinks.batch_writer(f"{output}/rejects"),
            checkpoint, "rejects", once,
        ),
    ]


def final_balances(spark: SparkSession, output: str) -> DataFrame:
    updates = sinks.read_output(
        spark, f"{output}/account-balances",
        "account string, transaction_count bigint, balance bigint, last_updated timestamp, value string",
    )
    return sinks.latest_per_key(updates.drop("value"), ["account"])


BALANCE_UPDATES = "seq bigint, account string, transaction_count bigint, balance bigint, last_updated timestamp"


def _balance_totals(txns: DataFrame) -> DataFrame:
    """One row per account; a record stored twice under one seq counts once."""
    return txns.distinct().groupBy("account").agg(
        F.max("seq").alias("seq"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("balance").alias("balance"),
        F.max("last_updated").alias("last_updated"),
    )


def _balance_updates(txns: DataFrame) -> DataFrame:
    txns = txns.distinct().withColumnsRenamed({"transaction_count": "_n", "balance": "_amount", "last_updated": "_time"})
    folds = {
        "transaction_count": ("sum", F.col("_n")), "balance": ("sum", F.col("_amount")), "_latest": ("max", F.col("_time")),
    }
    out = running_folds(txns, ["account"], ["seq"], plan_buckets(txns), folds)
    latest = balances.not_before_epoch(F.col("_latest")).alias("last_updated")
    return out.select("seq", "account", "transaction_count", "balance", latest)


def run_balance_update_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = TXN_LOG,
    max_files_per_trigger: int | None = None, once: bool = True, publish: Callable[[DataFrame], None] | None = None,
) -> list[StreamingQuery]:
    """One balance update per valid transaction, never coalesced, exactly once; rejected records to ``rejects``.

    ``publish`` is given each batch's updates as records of a topic. A batch that is repeated
    after a failure publishes them again with the same identities, by which
    ``logfold.sources.topics.read_once`` skips them.
    """
    _prepare(spark)
    log = stream_log(spark, source, name, max_files_per_trigger)
    txns = balances.valid(log, deduplicated=True).select(
        "seq", "account", F.lit(1).cast("bigint").alias("transaction_count"),
        F.col("amount").cast("bigint").alias("balance"), F.col("event_time").alias("last_updated"),
    )
    log_path = f"{output}/account-balances"
    write = update_writer(output, log_path, BALANCE_UPDATES, _balance_totals, _balance_updates)

    def write_and_publish(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        publish(balance_update_records(sinks.read_batch(batch.sparkSession, log_path, batch_id, BALANCE_UPDATES)))

    return [
        _start(txns, "append", write_and_publish if publish else write, checkpoint, "updates", once),
        _start(
            balances.rejected(log.dropDuplicates(["seq"]), deduplicated=True), "append",
            sinks.batch_writer(f"{output}/rejects"), checkpoint, "rejects", once,
        ),
    ]


def balance_update_records(updates: DataFrame) -> DataFrame:
    """Balance updates as records: the account, the balance as JSON, and the transaction's position as identity.

    A late transaction corrects the balances after it. Those are records of their own, so
    the balance is part of the identity.
    """
    value = balance_json(F.col("transaction_count"), F.col("balance"), F.col("last_updated"))
    identity = F.concat_ws(":", "seq", "transaction_count", "balance")
    return updates.select(F.col("account").alias("key"), value.alias("value"), identity_headers(identity).alias("headers"))


def run_hourly_volume_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, name: str | None = TXN_LOG,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Per (UTC hour of transaction time, account): count and sum, in state; no lateness cut-off."""
    _prepare(spark)
    log = stream_log(spark, source, name, max_files_per_trigger)
    per_account = _valid_stream(log).groupBy(
        F.window("event_time", "1 hour").start.alias("window_start"), "account"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("bigint").alias("amount_sum"))
    return [_start(per_account, "update", sinks.batch_writer(f"{output}/hourly"), checkpoint, "hourly", once)]


def final_hourly_volume(spark: SparkSession, output: str) -> DataFrame:
    updates = sinks.read_output(
        spark, f"{output}/hourly", "window_start timestamp, account string, transactions bigint, amount_sum bigint"
    )
    per_account = sinks.latest_per_key(updates, ["window_start", "account"])
    return per_account.groupBy("window_start").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("amount_sum").cast("bigint").alias("amount_sum"),
        F.count(F.lit(1)).alias("accounts"),
    )


# ---------------------------------------------------------------- enrichment


# How many positions behind the newest record of its log a record may come, at least: a day
# where `seq` counts nanoseconds. A log whose records are numbered one by one needs far less.
LATENESS = 24 * 60 * 60 * 10**9


def run_enrichment_stream(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
    purchase_name: str | None = PURCHASE_LOG, profile_name: str | None = PROFILE_LOG,
    profile_source: str | DataFrame | None = None, max_files_per_trigger: int | None = None, once: bool = True,
    lateness: int = LATENESS,
) -> list[StreamingQuery]:
    """Purchases enriched from the live profile changelog, to the inner and left join logs.

    Each user's profile is held in the state store, so no batch reads records of earlier
    ones. Purchases and profile records may arrive in any order and in any micro-batches:
    a purchase whose profile comes after it is written again, and ``final_enrichment`` reads
    its last row. What that needs, older profile versions and recent purchases, leaves the
    state once both logs are ``lateness`` positions past it; deleted profiles leave it too.
    """
    _prepare(spark)
    sides = []
    for side, folder, name in ((1, source, purchase_name), (0, profile_source or source, profile_name)):
        log = stream_log(spark, folder, name, max_files_per_trigger).where(F.col("key").isNotNull())
        if side:
            log = log.where(F.col("value").isNotNull())
        # Positions as nanoseconds: the watermark is what the slower of both logs has reached.
        log = log.select("seq", F.lit(side).alias("side"), "key", "value", F.timestamp_micros(F.expr("seq div 1000")).alias("at"))
        sides.append(log.withWatermark("at", f"{-(-lateness // state.POSITIONS_PER_MS)} milliseconds"))
    looked_up = _stateful(sides[0].unionByName(sides[1]), ["key"], state.profile_lookups, state.LOOKED_UP, state.PROFILE_STATE)
    writer = sinks.fan_out_writer(
        {
            f"{output}/{LEFT_LOG}": lambda df: df.drop("_matched"),
            # A null text takes back what an earlier batch may have written for the purchase.
            f"{output}/{INNER_LOG}": lambda df: df.select(
                "seq", "key", F.when(F.col("_matched"), F.col("enriched")).alias("enriched")
            ),
        }
    )
    return [_start(left_enriched(looked_up), "append", writer, checkpoint, "enrichment", once)]


def final_enrichment(spark: SparkSession, log_path: str) -> DataFrame:
    """The enriched purchases of one output log: of each purchase, what the last batch that looked it up wrote."""
    updates = sinks.read_output(spark, log_path, "seq bigint, key string, enriched string")
    last = F.max(sinks.BATCH).over(Window.partitionBy("seq"))
    return updates.withColumn("_last", last).where(
        (F.col(sinks.BATCH) == F.col("_last")) & F.col("enriched").isNotNull()
    ).drop("_last", sinks.BATCH)


# ---------------------------------------------------------------- runs over one data set


def _run_once(spark: SparkSession, job, data_dir: str, purpose: str) -> str:
    base = fresh_folder(spark, purpose)
    for query in job(spark, data_dir, f"{base}/out", f"{base}/checkpoint"):
        query.awaitTermination()
    return f"{base}/out"


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained by a restartable streaming job over the line log."""
    return final_word_counts(spark, _run_once(spark, run_word_count_stream, data_dir, "word_count_stream"))


def word_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts after every token, streamed without coalescing."""
    out = _run_once(spark, run_word_update_stream, data_dir, "word_update_stream")
    return final_updates(spark, f"{out}/word-count-output", WORD_UPDATES)


def color_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Color counts with retraction maintained by a restartable streaming job."""
    return final_color_counts(spark, _run_once(spark, run_color_count_stream, data_dir, "color_count_stream"))


def staged_vote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's changes of color, by two streaming jobs joined by a durable log of accepted votes."""
    base = fresh_folder(spark, "staged_vote_stream")
    for query in run_vote_staging_stream(spark, data_dir, f"{base}/staged", f"{base}/checkpoint"):
        query.awaitTermination()
    staged = f"{base}/staged/favorite-color-intermediary"
    for query in run_staged_color_stream(spark, staged, f"{base}/out", f"{base}/checkpoint"):
        query.awaitTermination()
    return sinks.read_output(spark, f"{base}/out/vote-changes", VOTE_CHANGES).drop(sinks.BATCH)


def color_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retraction and addition of the color counts, streamed one per change."""
    out = _run_once(spark, run_color_update_stream, data_dir, "color_update_stream")
    return final_updates(spark, f"{out}/favorite-color-output", COLOR_UPDATES)


def account_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account balances maintained exactly once by a restartable streaming job."""
    return final_balances(spark, _run_once(spark, run_account_balance_stream, data_dir, "account_balance_stream"))


def balance_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate balance, one update per transaction, streamed exactly once."""
    out = _run_once(spark, run_balance_update_stream, data_dir, "balance_update_stream")
    return final_updates(spark, f"{out}/account-balances", BALANCE_UPDATES)


def hourly_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions per UTC hour from a streaming windowed job that keeps late records."""
    return final_hourly_volume(spark, _run_once(spark, run_hourly_volume_stream, data_dir, "hourly_volume"))


def enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases enriched from the live profile changelog by a streaming job; the left output."""
    out = _run_once(spark, run_enrichment_stream, data_dir, "enrichment_stream")
    return final_enrichment(spark, f"{out}/{LEFT_LOG}")
