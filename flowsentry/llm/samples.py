"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_column: str = "doc_id", text_column: str = "text", each: bool = False) -> pa.Table:
    """(text, label) of at most ``max_rows`` labelled documents, drawn by a hash of the id;
    with ``each``, at most ``max_rows`` of every label, so that no rare label is left out.

    The draw depends on the ids alone, so it is repeatable. Labels that are null or have no
    document are passed over. ``max_rows`` bounds what reaches the driver."""
    ids = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).alias("label"))
    if each:
        # a hash limit from the label's count leaves about twice the wanted rows to be ranked
        counts = ids.groupBy("label").agg(F.count("*").alias("rows"))
        chance = (F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30))
        ids = ids.join(counts, "label").where(chance * F.col("rows") < 2 * max_rows + 100).drop("rows")
        place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id")))
        drawn = ids.withColumn("place", place).where(F.col("place") <= max_rows).drop("place")
    else:
        drawn = ids.orderBy(F.xxhash64("id"), "label").limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")
    table = rows.select(F.xxhash64("id").alias("order"), "text", "label").toArrow()
    return table.sort_by("order").select(["text", "label"]).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    """A column as one array, also for an empty table."""
    found = table.column(name).combine_chunks()
    return pa.concat_arrays(found.chunks) if isinstance(found, pa.ChunkedArray) else found
