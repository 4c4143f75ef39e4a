"""Word-level views of Arrow text batches, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters.
Everything works on a whole batch at once: the words of all texts become one
array of codes into the batch's own vocabulary, so costly work is done once per
distinct word and carried back by position.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text (null: no words); ``lower`` changes A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    blank = pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if blank.any():
        counts = counts - segment_sum(blank, counts)
        words = words.filter(pa.array(~blank))
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), counts, coded.dictionary)


def segment_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths; an empty segment gives 0."""
    kind = np.int64 if values.dtype.kind in "bui" else np.float64
    return _reduce(np.add, values, counts, kind)


def segment_max(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Largest value of each segment; an empty segment gives 0."""
    return _reduce(np.maximum, values, counts, values.dtype)


def _reduce(step: np.ufunc, values: np.ndarray, counts: np.ndarray, kind) -> np.ndarray:
    out = np.zeros(len(counts), dtype=kind)
    full = counts > 0
    if full.any():
        starts = (np.cumsum(counts) - counts)[full]
        out[full] = step.reduceat(values, starts, dtype=kind)
    return out


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's byte length."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), lengths
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], lengths


def small_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``limit`` bytes, at least one text each,
    so that working arrays stay small however long the texts are."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on between tasks, beside the JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)
