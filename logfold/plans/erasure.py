"""Erasing profile text of deleted users from the stored enrichment logs.

A purchase's output row holds a copy of the profile that was current. When the user is
deleted later, the copy must go too: the row of the left join then reads as one without a
profile, and the row of the inner join is removed. Profiles attached after the user's last
delete stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.records import enriched_text
from logfold.plans.enrichment import ASOF_SQL, INNER_LOG, LEFT_LOG, publish_enrichment
from logfold.session import configure, fresh_folder, stored
from logfold.sources.logs import PROFILE_LOG, PURCHASE_LOG, log_path, read_log
from logfold.streaming.sinks import BATCH, read_output, write_batch

ENRICHED = "seq bigint, key string, enriched string"


def last_deletes(profiles: DataFrame) -> DataFrame:
    """Per deleted user, the position of the last delete; a user created again is among them."""
    deletes = profiles.where(F.col("key").isNotNull() & F.col("value").isNull())
    return deletes.groupBy("key").agg(F.max("seq").alias("_deleted"))


def replace_rows(spark: SparkSession, path: str, stale: DataFrame) -> None:
    """Give the ``stale`` rows (``_batch``, ``seq``, ``text``) of an output log their new text; those with null go.

    Only the parts of the log that hold such rows are written again. They are complete in
    the shared storage folder before the first one is replaced.
    """
    stale = stored(stale.select(BATCH, "seq", "text"), "stale")
    parts = [row[0] for row in stale.select(BATCH).distinct().collect()]
    if not parts:
        return
    rows = read_output(spark, path, ENRICHED).where(F.col(BATCH).isin(parts))
    new = rows.join(stale.withColumn("_stale", F.lit(True)), [BATCH, "seq"], "left")
    new = new.where(F.col("_stale").isNull() | F.col("text").isNotNull())
    new = stored(new.select("seq", "key", F.coalesce("text", "enriched").alias("enriched"), BATCH), "rewritten")
    writer = new.repartition(BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(path)
    # A part without any row left is not among those just written.
    for part in set(parts) - {row[0] for row in new.select(BATCH).distinct().collect()}:
        write_batch(new.where("false").drop(BATCH), path, part)


def erase_profiles(spark: SparkSession, purchase_log_path: str, profile_log_path: str, out_dir: str) -> None:
    """Batch job: erase the profiles of deleted users from both enrichment logs in ``out_dir``.

    Works on what ``publish_enrichment`` and the enrichment stream write. Running it again
    changes nothing, and completes a run that broke off between the two logs.
    """
    configure(spark)
    deleted = last_deletes(read_log(spark, profile_log_path))
    due = lambda log: read_output(spark, f"{out_dir}/{log}", ENRICHED).join(deleted, "key").where("seq < _deleted")
    # The purchase's own text may look like an attached profile, so it is not cut out of the row.
    bought = read_log(spark, purchase_log_path).select("seq", "value")
    text = enriched_text(F.col("value"), F.lit(None).cast("string"), F.lit(False))
    left = due(LEFT_LOG).join(bought, "seq").withColumn("text", text).where("enriched <> text")
    replace_rows(spark, f"{out_dir}/{LEFT_LOG}", left)
    replace_rows(spark, f"{out_dir}/{INNER_LOG}", due(INNER_LOG).withColumn("text", F.lit(None).cast("string")))


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored left join of purchases and profiles after the profiles of deleted users were erased."""
    out = fresh_folder(spark, "erasure")
    logs = log_path(data_dir, PURCHASE_LOG), log_path(data_dir, PROFILE_LOG)
    publish_enrichment(spark, *logs, out)
    erase_profiles(spark, *logs, out)
    return read_output(spark, f"{out}/{LEFT_LOG}", ENRICHED).drop(BATCH)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ERASE_DELETED_USERS_SQL = f"""WITH {ASOF_SQL},
deleted AS (SELECT key, max(seq) AS last FROM prof WHERE value IS NULL GROUP BY key)
SELECT e.seq, e.key, CASE WHEN e.seq < d.last THEN 'Purchase=' || u.value || ',UserInfo=null' ELSE e.enriched END AS enriched
FROM enriched e JOIN pur u ON u.seq = e.seq LEFT JOIN deleted d ON d.key = e.key"""
