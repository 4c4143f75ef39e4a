"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from flowsentry.session import run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under ``spark.checkpoint.dir`` and
    read it back. Later jobs read only the columns they need, and losing an executor
    costs a re-read, not a recomputation."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_file(path: str) -> bytes:
    """A small parameter file (vocabulary) read where the job is started; its content
    travels with the tasks, so executors need no copy of the file."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
