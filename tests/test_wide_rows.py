"""Steps over rows of many columns, against the same steps in plain Spark expressions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowsentry.functions.numeric import FLOAT_LIMIT, parse_number, parse_numbers
from flowsentry.sources.tables import read_table


def test_batches_of_texts_parse_as_single_cells_do(spark):
    texts = ["1", " -2.5 ", "+3.", ".5e1", "1e400", "-1e400", "1e-400", "3.5e38", "\t7\r\n", "1d", "2F", "0x1p3", "NaN", "Infinity", "-inf",
             "", " ", "1 2", "1,5", "--1", "e5", "٣", "-0", "9007199254740993", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    for limit in (float("inf"), FLOAT_LIMIT):
        cells = [r["v"] for r in df.select("i", parse_number(F.col("t"), limit).alias("v")).orderBy("i").collect()]
        assert parse_numbers(pa.array(texts), limit).to_pylist() == cells


def test_stages_over_wide_tables_are_compiled(spark, tmp_path):
    spark.range(3).select(*[F.col("id").alias(f"c{i}") for i in range(60)]).write.parquet(str(tmp_path / "wide.parquet"))
    read_table(spark, str(tmp_path), "wide")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
