"""SentencePiece encoding and decoding of whole texts through a table of distinct chunks.

The BPE vocabularies that this module accepts have no piece that goes on past a white-space
marker, so no merge crosses the start of a marked word. A text is therefore cut at its
spaces, each distinct marked word of a batch is segmented once, and the ids are joined back
by position. Where spaces stand together or at an end of the text, or the text holds the
marker itself, a chunk's limits are not plain, and the library encodes the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.storage import local_file
from flowsentry.llm.text import small_slices

MARKER = "▁"
DECODED_ROWS = 256
UNCLEAR = rf"^ |  | $|{MARKER}"


@lru_cache(maxsize=2)
def load_model(model: bytes):
    """The processor of this process for a model file's content; refuses a vocabulary
    whose pieces cross a marker, which this method cannot serve."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(MARKER in p.lstrip(MARKER) for p in pieces):
        raise ValueError("the vocabulary has pieces that go on past a white-space marker")
    return processor


def encode_batch(texts: pa.Array, model: bytes) -> pa.Array:
    """Ids of every text, exactly as the library gives them; null counts as empty."""
    processor = load_model(model)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, UNCLEAR)
    plain = pc.if_else(whole, "", texts)
    chunks = pc.split_pattern(plain, " ")
    counts = pc.list_value_length(chunks).to_numpy(zero_copy_only=False)
    coded = chunks.flatten().dictionary_encode()
    table = pa.array(processor.encode(coded.dictionary.to_pylist(), num_threads=1), pa.list_(pa.int32()))
    by_chunk = table.take(coded.indices)
    lengths = pc.list_value_length(by_chunk).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), by_chunk.flatten())
    if not pc.any(whole).as_py():
        return ids
    rest = pa.array(processor.encode(texts.filter(whole).to_pylist(), num_threads=1), pa.list_(pa.int32()))
    place = whole.to_numpy(zero_copy_only=False)
    order = np.where(place, len(ids) + np.cumsum(place) - 1, np.arange(len(ids)))
    return pa.concat_arrays([ids, rest]).take(pa.array(order))


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) for every row, the ids as an array. Other columns are ignored."""
    model = local_file(model_path)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in small_slices(batch.column(1)):
                found = encode_batch(texts, model)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), found], [id_column, "ids"])
                at += len(texts)

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_column, text_column).mapInArrow(ids, schema)


def decode(ids: Column, model_path: str) -> Column:
    """Column of texts for a column of id arrays, by the library's own decoder;
    a null array gives a null text."""
    model = local_file(model_path)

    @F.arrow_udf("string")
    def texts(batch: pa.Array) -> pa.Array:
        processor, parts = load_model(model), [pa.array([], pa.string())]
        for at in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(at, DECODED_ROWS)
            found = processor.decode([x or [] for x in part.to_pylist()], num_threads=1)
            parts.append(pc.if_else(part.is_valid(), pa.array(found, pa.string()), None))
        return pa.concat_arrays(parts)

    return texts(ids)
