"""Pack documents into fixed-length training sequences by concatenate and cut.

All documents, each followed by an end token, form one long stream that is cut every
``length`` tokens. The first pass tokenizes and writes the documents with their start
inside their partition. The partitions' token totals, summed up in order, then give every
document its place in the stream, so the second pass cuts without any shuffle. A sequence
that lies in one task's rows is complete at once; only the boundary records, parts of
sequences that reach into another task's rows, are shuffled to be joined.
Only the last sequence of the whole stream can be shorter than ``length``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.storage import local_file, written
from flowsentry.llm.text import small_slices
from flowsentry.llm.word_tokens import WordTokenizer

PIECE_NUMBERS = ("start", "length", "offset", "doc_tokens")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """First pass: (doc_id, part, part_start, n, ids) for every row, written once.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as empty,
    repeated rows and null ids are packed like any other row."""
    definition = local_file(tokenizer_path).decode()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        tokenizer, end = WordTokenizer(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            at = 0
            for texts in small_slices(batch.column(1), 4 << 20):
                ids, counts = tokenizer.encode(texts)
                data, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
                rows = [data[e - 4 * n:e] + end for e, n in zip(ends.tolist(), counts.tolist())]
                starts = start + np.cumsum(counts + 1) - counts - 1
                start += int(counts.sum()) + len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                     pa.array(starts), pa.array(counts + 1), pa.array(rows, pa.binary())],
                    ["doc_id", "part", "part_start", "n", "ids"])
                at += len(texts)

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
                           T.StructField("n", T.LongType()), T.StructField("ids", T.BinaryType())])
    return written(docs.select(id_column, text_column).mapInArrow(encode, schema), "tokens")


def cut(tokens: DataFrame, length: int) -> DataFrame:
    """Second pass: the sequence records (sequence_id, offset, size, ids, pieces), written once.

    A record of full ``size`` is a whole sequence; smaller ones are boundary records.
    ``pieces`` lists the parts of documents in the record."""
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n")).collect()
    base, before = {}, 0  # one entry for each partition of the input
    for row in sorted(totals):
        base[row["part"]] = before
        before += row["n"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, place, schema = [], -1, None
        for batch in batches:
            schema = _record_schema(batch.schema.field(0).type)
            for doc_id, part, part_start, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                at, done = base[part] + part_start, 0
                if at != place or not records:
                    records.append({"sequence_id": at // length, "offset": at % length, "size": 0, "ids": [], "pieces": []})
                while done < n:
                    record = records[-1]
                    if record["offset"] + record["size"] == length:
                        record = {"sequence_id": (at + done) // length, "offset": 0, "size": 0, "ids": [], "pieces": []}
                        records.append(record)
                    take = min(n - done, length - record["offset"] - record["size"])
                    piece = ids[4 * done:4 * (done + take)]
                    record["pieces"].append({"doc_id": doc_id, "start": done, "length": take,
                                             "offset": record["offset"] + record["size"], "doc_tokens": n})
                    record["ids"].append(piece)
                    record["size"] += take
                    done += take
                place = at + n
                if len(records) > 500:
                    yield pa.RecordBatch.from_pylist([_joined(r) for r in records[:-1]], schema=schema)
                    del records[:-1]
        if records:
            yield pa.RecordBatch.from_pylist([_joined(r) for r in records], schema=schema)

    piece = T.StructType([T.StructField("doc_id", tokens.schema["doc_id"].dataType),
                          *(T.StructField(name, T.LongType()) for name in PIECE_NUMBERS)])
    fields = [*(T.StructField(name, T.LongType()) for name in ("sequence_id", "offset", "size")),
              T.StructField("ids", T.BinaryType()), T.StructField("pieces", T.ArrayType(piece))]
    return written(tokens.select("doc_id", "part", "part_start", "n", "ids").mapInArrow(windows, T.StructType(fields)), "sequences")


def _record_schema(id_type: pa.DataType) -> pa.Schema:
    piece = pa.struct([("doc_id", id_type), *((name, pa.int64()) for name in PIECE_NUMBERS)])
    return pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("size", pa.int64()),
                      ("ids", pa.binary()), ("pieces", pa.list_(piece))])


def _joined(record: dict) -> dict:
    return record | {"ids": b"".join(record["ids"])}


def pieces(sequences: DataFrame) -> DataFrame:
    """One row for each part of a document in the packed sequences: its document, its place
    there, its sequence and its offset in it, and a CRC-32 of its ids as they lie in the sequence."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [memoryview(row) for row in batch.column("ids").to_pylist()], batch.column("pieces")
            owners, parts = found.value_parent_indices().to_numpy(), found.flatten()
            starts, lengths = (parts.field(name).to_numpy() * 4 for name in ("offset", "length"))
            checks = [zlib.crc32(ids[i][a:a + n]) for i, a, n in zip(owners.tolist(), starts.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays([*parts.flatten(), pa.array(checks, pa.int64()), batch.column("sequence_id").take(pa.array(owners))],
                                             ["doc_id", *PIECE_NUMBERS, "ids_crc32", "sequence_id"])

    piece = sequences.schema["pieces"].dataType.elementType.fields
    schema = T.StructType([*piece, T.StructField("ids_crc32", T.LongType()), T.StructField("sequence_id", T.LongType())])
    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(read, schema)


def sequences(records: DataFrame, length: int) -> DataFrame:
    """Whole sequences (sequence_id, ids, pieces): complete records as they are,
    boundary records joined in order of offset. ``ids`` are little-endian 32-bit integers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces")))
    joined = (records.where(F.col("size") < length).groupBy("sequence_id").agg(parts.alias("parts"))
              .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"), F.flatten("parts.pieces").alias("pieces")))
    return records.where(F.col("size") == length).select("sequence_id", "ids", "pieces").unionByName(joined)


def with_id_arrays(sequences: DataFrame) -> DataFrame:
    """The sequences with their ids as arrays of integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)]).astype(np.int32)
            values = np.frombuffer(b"".join(ids.to_pylist()), "<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values), batch.column(2)], batch.schema.names)

    schema = T.StructType([f if f.name != "ids" else T.StructField("ids", T.ArrayType(T.IntegerType())) for f in sequences.schema])
    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(unpack, schema)
