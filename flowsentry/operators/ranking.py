"""Exact dense ranks that survive skew.

``row_number`` over ``Window.partitionBy(g)`` sends a whole group to one
task; when one class, file or key holds a third of the table that task gets
a third of the data.  Here the order column is cut into buckets of bounded
width, rows are counted per (group, bucket), the counts become per-bucket
offsets with a running sum over the small count table, and each row's rank
is its bucket offset plus its row number within the (group, bucket).  The
row-level window only ever sees one bucket.  The offset table is joined
back on (group, bucket); Spark broadcasts it when its measured size allows
and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_rank(df: DataFrame, group_cols: list[str], order_col: str, bucket_width: int,
               tiebreak: list[str] | None = None, out: str = "rank",
               limit_col: str | None = None) -> DataFrame:
    """Add ``out``: 0-based rank within ``group_cols`` by (order_col, tiebreak).

    ``order_col`` must be a non-negative integer column; ``bucket_width``
    bounds how many distinct order values share a bucket.  With
    ``limit_col`` (a column of df holding a per-row cap), rows in buckets
    that start at or beyond the cap are dropped before ranking, so only rows
    that can rank below the cap are sorted."""
    tiebreak = tiebreak or []
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    bucket_keys = [*group_cols, "_bucket"]
    counts = keyed.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_keys, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = keyed.join(offsets, on=bucket_keys, how="inner")
    if limit_col is not None:
        joined = joined.filter(F.col("_offset") < F.col(limit_col))
    within = Window.partitionBy(*bucket_keys).orderBy(F.col(order_col), *[F.col(c) for c in tiebreak])
    ranked = joined.withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
    return ranked.drop("_bucket", "_offset")


def file_positions(df: DataFrame, file_col: str | list[str] = "source_file", order_col: str = "line_no",
                   bucket_width: int = 65536, out: str = "position") -> DataFrame:
    """0-based position of each row within its file in ``order_col`` order.

    Requires (file, order) to be unique.  A bucket holds at most
    ``bucket_width`` rows, so a huge file is ranked by many tasks."""
    groups = [file_col] if isinstance(file_col, str) else list(file_col)
    return exact_rank(df, groups, order_col, bucket_width, out=out)


def global_positions(df: DataFrame, file_col: str = "source_file", order_col: str = "line_no",
                     bucket_width: int = 65536, out: str = "position",
                     group_cols: list[str] | None = None) -> DataFrame:
    """0-based position over the whole table in (file, order) order.

    Buckets are (file, order div width); their offsets come from one running
    sum over the bucket-count table, which holds one row per bucket, not per
    row."""
    groups = list(group_cols or [])
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*groups, file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*groups).orderBy(file_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, file_col, "_bucket",
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = keyed.join(offsets, on=[*groups, file_col, "_bucket"], how="inner")
    within = Window.partitionBy(*groups, file_col, "_bucket").orderBy(order_col)
    return joined.withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")) \
        .drop("_bucket", "_offset")


def random_key_rank(df: DataFrame, group_cols: list[str], key_col: str, tiebreak: list[str],
                    bits: int = 16, out: str = "rank", limit_col: str | None = None,
                    key_bits: int = 52) -> DataFrame:
    """Rank within groups by a uniform hash key; 2^bits buckets per group."""
    return exact_rank(df, group_cols, key_col, 2 ** (key_bits - bits), tiebreak=tiebreak,
                      out=out, limit_col=limit_col)
