"""Distance between the value distributions of two tables, column by column.

Both tables are reduced to counts per distinct value. The counts are sorted by range over
all tasks and written once; running shares then need only each part's totals from the
parts before it, so no column has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import materialize

SIDES = ("reference", "upload")


def _counts(df: DataFrame, side: str) -> DataFrame:
    long = df.select(*[F.col(c).cast("double").alias(c) for c in df.columns]).unpivot([], df.columns, "column", "value")
    ones = [F.lit(int(s == side)).alias(s) for s in SIDES]
    return long.select("column", "value", *ones)


def feature_drift(reference: DataFrame, upload: DataFrame, names: dict[str, str]) -> DataFrame:
    """(feature, reference_rows, upload_rows, missing_share, drift) for each column of ``names``.

    Null values are left out. ``missing_share`` is the share of upload rows without a
    value (null without upload rows); ``drift`` is null when either side has no values."""
    both = _counts(reference, "reference").unionByName(_counts(upload, "upload")).where(F.col("value").isNotNull())
    sums = [F.sum(s).alias(s) for s in SIDES]
    per_value = both.groupBy("column", "value").agg(*sums)
    parts = materialize(per_value.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()))

    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    totals = parts.groupBy("column", "part").agg(*sums).select(
        "column", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in SIDES])
    up_to = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.sum(s).over(up_to) + F.col(f"{s}_before"), F.col(f"{s}_rows")) for s in SIDES]
    gaps = parts.join(totals, ["column", "part"]).withColumn("gap", F.abs(shares[0] - shares[1]))
    found = gaps.groupBy("column").agg(F.max("gap").alias("drift"), *[F.max(f"{s}_rows").alias(f"{s}_rows") for s in SIDES])

    listed = reference.sparkSession.createDataFrame(list(names.items()), "column STRING, feature STRING")
    uploads = F.lit(upload.count())
    rows = {s: F.coalesce(F.col(f"{s}_rows"), F.lit(0)).cast("bigint") for s in SIDES}
    return listed.join(found, "column", "left").select(
        "feature", rows["reference"].alias("reference_rows"), rows["upload"].alias("upload_rows"),
        F.try_divide(uploads - rows["upload"], uploads).alias("missing_share"), "drift")
