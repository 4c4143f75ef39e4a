"""Window cutting and positions, against direct computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsentry.operators import ranking


def rows_frame(spark, sizes: dict):
    rows = [(f, 2 + 3 * i, float(i)) for f, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, v DOUBLE")


def test_bucketed_positions_equal_row_number(spark):
    df = rows_frame(spark, {"a": 50, "b": 7, "c": 1})
    got = ranking.file_positions(df, bucket_width=4).select("source_file", "line_no", "position")
    expected = df.select("source_file", "line_no", (F.row_number().over(
        Window.partitionBy("source_file").orderBy("line_no")) - 1).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_positions_are_dense(spark):
    df = rows_frame(spark, {"a": 20, "b": 5})
    got = sorted((r["source_file"], r["line_no"], r["position"])
                 for r in ranking.global_positions(df, bucket_width=8).collect())
    assert [p for _, _, p in got] == list(range(25))
