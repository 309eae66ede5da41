"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs regardless of who built the session:
# - days and hours are UTC calendar units;
# - a JSON object with a repeated field keeps its last occurrence.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Sensible defaults that are only applied when the session leaves them unset.
_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). Only a local-mode session without
    either setting gets a fresh temporary folder; a cluster session without one
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="logfold-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/logfold/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared storage folder and read back.

    This cuts the lineage where executors may be lost, and gives the optimizer the real
    size of the table, so that it broadcasts it only below the session's threshold.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "logfold", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local-mode session for development, tests and command-line runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
