"""Document quality by histogram gradient-boosted trees over document statistics.

Training bins every statistic into a histogram of quantiles and grows complete trees level
by level. The trees are flattened into arrays (a node's children are at 2i+1 and 2i+2), so
a whole batch goes down all trees at once with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.text import segment_max, segment_sum, small_slices, split_words

STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "distinct_pairs", "capitals", "digits",
              "symbols", "sentence_ends", "commas", "letterless_words", "lines", "longest_word", "end_word_length")


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all 0 for a text without words."""
    parts = [_statistics(part) for part in small_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.float32)


def _statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    vocabulary, codes, counts = words.vocabulary, words.codes.astype(np.int64), words.counts

    def total(of_word: pa.Array) -> np.ndarray:
        return segment_sum(of_word.to_numpy(zero_copy_only=False).astype(np.float32)[codes], counts)

    def matches(pattern: str) -> pa.Array:
        return pc.count_substring_regex(vocabulary, pattern)

    length = pc.utf8_length(vocabulary)
    letters = matches(r"\p{L}")
    ends = pc.match_substring_regex(vocabulary, r"[.!?]$")
    chars, n = np.maximum(total(length), 1), np.maximum(counts, 1)
    distinct, top = _repetition(words.owners, codes, len(vocabulary), len(counts))
    same = words.owners[1:] == words.owners[:-1]
    pairs, _ = _repetition(words.owners[1:][same], _codes(codes[:-1][same] * len(vocabulary) + codes[1:][same]), None, len(counts))
    by_word = length.to_numpy(zero_copy_only=False).astype(np.float32)[codes]
    closing = ends.to_numpy(zero_copy_only=False)[codes]
    columns = [
        np.log1p(counts), chars / n, distinct / n, top / n, pairs / n,
        total(matches(r"\p{Lu}")) / np.maximum(total(letters), 1), total(matches(r"\p{N}")) / chars,
        total(matches(r"[^\p{L}\p{N}.,]")) / chars, segment_sum(closing, counts) / n,
        total(pc.ends_with(vocabulary, ",")) / n, total(pc.equal(letters, 0)) / n,
        pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) / n,
        segment_max(by_word, counts),
        segment_sum(by_word * closing, counts) / np.maximum(segment_sum(closing, counts), 1)]
    table = np.stack(columns, axis=1).astype(np.float32)
    table[counts == 0] = 0
    return table


def _codes(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _repetition(owners: np.ndarray, codes: np.ndarray, size: int | None, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the number of distinct codes and how often the commonest occurs."""
    if not len(codes):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    size = size or int(codes.max()) + 1
    keys, times = np.unique(owners * size + codes, return_counts=True)
    distinct = np.bincount(keys // size, minlength=texts)
    return distinct, segment_max(times, distinct)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one row per tree: statistic and limit of every inner node, value of every leaf."""

    start: float
    statistic: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = self.statistic.shape
        node, tree, at = np.zeros((len(rows), trees), np.int64), np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (rows[at, self.statistic[tree, node]] > self.limit[tree, node])
        return self.start + self.value[tree, node - inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, penalty: float = 2.0, least: int = 10) -> Trees:
    """Boost ``trees`` trees on the log loss; without labels of both kinds the result is constant."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    statistic, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    value = np.zeros((trees, inner + 1))
    if not len(labels) or labels.min() == labels.max():
        return Trees(start, statistic, limit, value)
    columns = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32) for c in range(columns)]
    binned = np.stack([np.searchsorted(edges[c], rows[:, c], side="left") for c in range(columns)], axis=1)
    margin = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            local = node - first
            sums = np.stack([[np.bincount((local * bins + binned[:, c]), w, width * bins).reshape(width, bins)
                              for w in (slope, curve, None)] for c in range(columns)])
            left, whole = np.cumsum(sums, axis=3), sums.sum(axis=3, keepdims=True)
            right = whole - left
            score = (left[:, 0] ** 2 / (left[:, 1] + penalty) + right[:, 0] ** 2 / (right[:, 1] + penalty)
                     - whole[:, 0] ** 2 / (whole[:, 1] + penalty))
            score[(left[:, 2] < least) | (right[:, 2] < least)] = 0
            for i in range(width):
                c, b = np.unravel_index(np.argmax(score[:, i]), score[:, i].shape)
                if score[c, i, b] > 1e-6:
                    statistic[t, first + i], limit[t, first + i] = c, edges[c][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), statistic[t, node]] > limit[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += value[t][leaf]
    return Trees(start, statistic, limit, value)


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(document_statistics(texts)))

    return score(text)
