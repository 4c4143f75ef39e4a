"""Cleaning of raw flow exports.

Rules, in order:

1. the label loses edge whitespace (tabs included); a null or empty label
   marks the row unlabeled, and it is dropped;
2. every flow cell is parsed as a number; text that is not a finite decimal
   number (null, empty, ``Infinity``, ``NaN``, ``abc``, ``1d``...) is missing;
3. a labelled row with any missing cell is incomplete, and it is dropped;
4. complete rows equal in all 78 values (as doubles) and the label are
   repeats; the first in (source_file, line_no) order is kept;
5. values are then stored as FLOAT.  Two doubles that differ only below
   float precision (16777216 and 16777217) both survive step 4 and become
   equal after step 5; the clean table keeps both rows.

Step 4 is one hash aggregation on the values; partial aggregation collapses
re-delivered copies on the map side, so a hot value set never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.functions.numeric import FLOAT_LIMIT, number_table, strip_edges
from flowsentry.schema import BENIGN, FLOW_COLUMNS, LABEL


def parse_flows(raw: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """source_file, line_no, the stripped label (null when empty), ``values`` = the flow
    cells parsed as an ARRAY<DOUBLE> in column order (null where missing or beyond the
    range of FLOAT), and ``missing``, the number of such nulls.

    The cells are parsed column by column in Arrow batches."""
    label = strip_edges(F.col(LABEL).cast("string"))
    cells = raw.select("source_file", "line_no", F.when(label != "", label).alias(LABEL),
                       *[F.col(c).cast("string").alias(c) for c in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, missing = number_table(batch.columns[3:], FLOAT_LIMIT)
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(columns))
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel(), mask=missing.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists, pa.array(missing.sum(axis=1, dtype=np.int32))],
                                             ["source_file", "line_no", LABEL, "values", "missing"])

    schema = T.StructType([*cells.schema.fields[:3], T.StructField("values", T.ArrayType(T.DoubleType())),
                           T.StructField("missing", T.IntegerType())])
    return cells.mapInArrow(parse, schema)


def dedupe_flows(parsed: DataFrame) -> DataFrame:
    """Keep the first (source_file, line_no) of each set of equal complete rows.

    A 64-bit hash of the row leads the grouping key so the sort compares whole
    value arrays only between rows whose hashes collide; label and values stay
    in the key, so equality is still exact."""
    complete = parsed.filter(F.col(LABEL).isNotNull() & (F.col("missing") == 0))
    grouped = complete.groupBy(F.xxhash64(LABEL, "values").alias("_h"), LABEL, "values").agg(
        F.min(F.struct("source_file", "line_no")).alias("first"))
    return grouped.select("first.source_file", "first.line_no", "values", LABEL)


def clean_flows(raw: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """The clean flow table: source_file, line_no, flow columns as FLOAT, label."""
    deduped = dedupe_flows(parse_flows(raw, columns))
    return deduped.select(
        "source_file", "line_no",
        *[F.col("values")[i].cast("float").alias(c) for i, c in enumerate(columns)],
        LABEL,
    )


def with_binary_label(df: DataFrame, benign: str = BENIGN, has_benign: bool = True) -> DataFrame:
    """label_binary: 0 for the benign class, else 1 (all 1 when no benign class exists)."""
    flag = (F.col(LABEL) != F.lit(benign)) if has_benign else F.lit(True)
    return df.withColumn("label_binary", flag.cast("tinyint"))


def cleaning_audit(raw: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """One row counting what cleaning removes; the counts partition the input rows."""
    parsed = parse_flows(raw, columns)
    status = (F.when(F.col(LABEL).isNull(), "unlabeled")
              .when(F.col("missing") > 0, "incomplete").otherwise("complete"))
    keyed = parsed.select(
        status.alias("status"), "missing",
        F.when(status == "complete", F.col(LABEL)).alias(LABEL),
        F.when(status == "complete", F.col("values")).alias("values"),
    )
    groups = keyed.groupBy(F.xxhash64(LABEL, "values").alias("_h"), "status", LABEL, "values").agg(
        F.count(F.lit(1)).alias("n"), F.sum("missing").alias("missing"))

    def is_(name: str) -> Column:
        return F.col("status") == name

    return groups.agg(
        F.sum("n").cast("bigint").alias("input_rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(F.when(is_("unlabeled"), F.col("n"))), F.lit(0)).cast("bigint").alias("unlabeled_rows"),
        F.coalesce(F.sum(F.when(is_("incomplete"), F.col("n"))), F.lit(0)).cast("bigint").alias("incomplete_rows"),
        F.coalesce(F.sum(F.when(is_("complete"), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(is_("complete")).cast("bigint").alias("clean_rows"),
    )
