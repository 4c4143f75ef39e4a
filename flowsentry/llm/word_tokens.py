"""Token ids of whole texts for tokenizers that drop white space.

With such a tokenizer no token spans white space, so a text's ids are those of its
words in order. Each distinct word is tokenized once and the ids are joined by position.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsentry.llm.text import Words, hash_words, split_words

TABLE_BYTES = 64 << 20


class WordTokenizer:
    """Tokenizes through a table of the words seen so far, emptied at ``TABLE_BYTES``.

    The table holds flat arrays, a fraction of the size of Python objects. A task makes its
    own, so the table's memory is free again when the task ends."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # by hash: the word's row
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Ids of every word, in small batches: the library's results are a hundred times larger than their ids."""
        parts = [[e.ids for e in self.tokenizer.encode_batch_fast(words.slice(at, 5000).to_pylist(), add_special_tokens=False)]
                 for at in range(0, len(words), 5000)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(pa.array(part, pa.list_(pa.int32())) for part in parts)])

    def _word_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        if sum(part.nbytes for part in (self.hashes, self.rows, self.words, self.ids)) > TABLE_BYTES:
            self._clear()
        hashes = hash_words(vocabulary)
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            new = new[np.argsort(hashes[new])]
            words, at = vocabulary.take(pa.array(new)), np.searchsorted(self.hashes, hashes[new])
            self.rows = np.insert(self.rows, at, len(self.words) + np.arange(len(new), dtype=np.int32))
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.words = pa.concat_arrays([self.words, words])
            self.ids = pa.concat_arrays([self.ids, self._tokenize(words)])
        rows = pa.array(self.rows[np.searchsorted(self.hashes, hashes)])
        if not pc.all(pc.equal(self.words.take(rows), vocabulary), min_count=0).as_py():
            return self._tokenize(vocabulary)  # two words with one hash
        return self.ids.take(rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch end to end, and each text's number of ids."""
        # The tokenizer lower-cases, and always splits a full stop or comma from a
        # letter or digit before it. Doing both first leaves fewer distinct words.
        plain = pc.ascii_lower(pc.fill_null(texts, ""))
        special = pc.match_substring(plain, "<|")
        if pc.any(special).as_py():
            plain = pc.if_else(special, pc.fill_null(texts, ""), plain)
        words: Words = split_words(pc.replace_substring_regex(plain, r"([\p{L}\p{N}])([.,])", r"\1 \2"))
        by_word = self._word_ids(words.vocabulary).take(pa.array(words.codes, pa.int32()))
        lengths = pc.list_value_length(by_word).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(words.counts)])]
        return by_word.flatten().to_numpy(zero_copy_only=False), np.diff(ends)


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of this process for a definition (the text of its JSON file)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)
