"""Micro-batch output that a replay neither repeats nor overwrites.

A batch is written to ``batch_id=<id>/attempt=<name>``. Spark adds ``_SUCCESS`` last, so a
batch is complete once an attempt has it. A replayed batch that is complete is skipped; one
whose write was cut short gets a new attempt, and readers pass over the old one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_attempts(spark: SparkSession, out_dir: str, batch: str = "*") -> list[str]:
    """Folders of the complete attempts, in batch order."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, f"batch_id={batch}", "attempt=*", "_SUCCESS"))
    found = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def write_batch_once(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write a micro-batch unless an earlier attempt is complete."""
    name = f"{batch_id:012d}"
    if not complete_attempts(batch.sparkSession, out_dir, name):
        batch.write.parquet(os.path.join(out_dir, f"batch_id={name}", f"attempt={uuid.uuid4().hex[:12]}"))


def read_batches(spark: SparkSession, out_dir: str, newest_only: bool = False, only: int | None = None) -> DataFrame:
    """The rows of all complete batches, of the newest one, or ``only`` of one."""
    paths = complete_attempts(spark, out_dir, "*" if only is None else f"{only:012d}")
    if not paths:
        raise FileNotFoundError(f"no complete batch under {out_dir}")
    return spark.read.parquet(*(paths[-1:] if newest_only else paths))
