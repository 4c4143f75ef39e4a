"""Exact deduplication of whole texts by Grace hashing.

Records meet in hash partitions, and within a partition in a table that compares complete
texts. What does not fit the table's memory is dealt by further hash bits to spill files,
each of which is then handled in the same way, until every bucket fits. A Python dict serves
as the table: it is an open-addressing hash table that compares whole keys.

Every task first merges the copies among its own rows, so a text that makes up a third of
all rows reaches its hash partition as one record per task.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_BYTES = 128 << 20
SPILL_FILES = 16
BATCH_BYTES = 32 << 20


def merge_copies(records: Iterator[tuple], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple]:
    """Merge (digest, text, largest id, rows) records of equal text.

    Once the table is full, records of texts that it lacks go to spill files by the
    ``level``-th digest byte. The files are scratch space of this task and go with it;
    a task that is run again writes its own."""
    table: dict[bytes, list] = {}
    held, files = 0, []
    with tempfile.TemporaryDirectory() as scratch:
        for digest, text, largest, rows in records:
            entry = table.get(text)
            if entry is not None:
                entry[1] = largest if entry[1] is None else entry[1] if largest is None else max(entry[1], largest)
                entry[2] += rows
            elif held < table_bytes or level >= len(digest):
                table[text] = [digest, largest, rows]
                held += len(text) + 200
            else:
                files = files or [open(os.path.join(scratch, str(i)), "w+b") for i in range(SPILL_FILES)]
                pickle.dump((digest, text, largest, rows), files[digest[level] % SPILL_FILES])
        for text, (digest, largest, rows) in table.items():
            yield digest, text, largest, rows
        table.clear()
        for file in files:
            file.seek(0)
            yield from merge_copies(_spilled(file), table_bytes, level + 1)
            file.close()


def _spilled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _normal(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist()


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""
    return pa.array([hashlib.sha256(t).digest() for t in _normal(texts)], pa.binary())


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each distinct text: (digest, keep_id, group_size).

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    ``keep_id`` is the largest id of the group, null only if all its ids are null."""
    id_type = docs.schema[id_column].dataType
    digest, text = T.StructField("digest", T.BinaryType()), T.StructField("text", T.BinaryType())
    totals = [T.StructField("keep_id", id_type), T.StructField("group_size", T.LongType())]

    def own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((hashlib.sha256(text).digest(), text, i, 1) for b in batches
                for i, text in zip(b.column(0).to_pylist(), _normal(b.column(1))))
        yield from _batches(merge_copies(rows, table_bytes), with_text=True)

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        yield from _batches(merge_copies(rows, table_bytes), with_text=False)

    merged = docs.select(id_column, text_column).mapInArrow(own_rows, T.StructType([digest, text, *totals]))
    return merged.repartition("digest").mapInArrow(partition, T.StructType([digest, *totals]))


def _batches(rows: Iterator[tuple], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of merged records, of bounded rows and bytes."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        digests, texts, ids, counts = zip(*held)
        columns = {"digest": pa.array(digests, pa.binary()), "text": pa.array(texts, pa.binary()),
                   "keep_id": pa.array(ids), "group_size": pa.array(counts, pa.int64())}
        return pa.RecordBatch.from_pydict({k: v for k, v in columns.items() if with_text or k != "text"})

    for row in rows:
        held.append(row)
        size += len(row[1])
        if len(held) == 10_000 or size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` by id: (id, digest, keep_id, group_size, kept).

    ``kept`` marks the row with the group's largest id. Rows that repeat both id and text
    are one document delivered twice and get the same marks. Other columns are ignored."""
    groups = copy_groups(docs, id_column, text_column, table_bytes)
    rows = docs.select(F.col(id_column), text_digest(F.col(text_column)).alias("digest"))
    return rows.join(groups, "digest").withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id; all columns
    stay. Of rows that repeat both id and text, one stays.

    Rows meet their group by id, not by text, so a hot group of copies stays spread."""
    digest, key = "digest of text", "id of row"  # names with spaces, which no input column should have
    groups = copy_groups(docs, id_column, text_column)
    stay = groups.select(F.col("digest").alias(digest), _key("keep_id").alias(key))
    rows = docs.withColumn(digest, text_digest(F.col(text_column))).withColumn(key, _key(id_column))
    order = Window.partitionBy(key, digest).orderBy(key)
    kept = rows.join(stay, [key, digest]).withColumn("repeat of row", F.row_number().over(order))
    return kept.where(F.col("repeat of row") == 1).select(*[F.col(f"`{c}`") for c in docs.columns])


def _key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
