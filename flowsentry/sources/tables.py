"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowsentry.session import compile_wide_rows

WIDE_COLUMNS = 40


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = spark.read.parquet(table_path(data_dir, name))
    if len(table.columns) > WIDE_COLUMNS:
        compile_wide_rows(spark)
    return table


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) to read a table as a stream, be it one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(data_dir, name), "*.parquet") if files.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")
