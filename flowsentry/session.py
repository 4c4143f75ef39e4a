"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 << 20

def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "flowsentry",
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings every job here assumes: UTC time, adaptive
    execution with skew handling, Arrow transfer, and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark run stages over many columns as several small methods.

    The JVM never compiles a method of more than 8,000 bytes, and one generated for a whole
    stage over flow rows is longer, so it would be interpreted for every row."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def cut_python_batches(spark: SparkSession) -> None:
    """Cut the batches that Spark hands to Python at ``BATCH_BYTES``.

    Spark counts only their rows by default, so ten thousand long texts would come at once and the
    memory of a Python worker would grow with the texts."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    given = spark.conf.get(name, None)
    if not (given and given.isdigit() and 0 < int(given) <= BATCH_BYTES):
        spark.conf.set(name, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set to shared storage.  Only when it is unset
    (a local session) a folder under the system temp dir is chosen and
    recorded in the session, so every job of the session agrees on it; on a
    cluster an unset folder is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        base = os.environ.get("TMPDIR", "/tmp")
        root = os.path.join(base, f"flowsentry-checkpoints-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str | None = None, partition_by: tuple[str, ...] = (),
                options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet (by default in a new folder under the
    checkpoint folder) and continue from the written copy: later jobs read only
    the columns and rows they need, and a lost executor costs a re-read only.

    Nothing is overwritten: a ``path`` that exists is an error. ``options`` are those of the Parquet writer."""
    path = path or run_folder(df.sparkSession, "table")
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
