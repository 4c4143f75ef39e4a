"""Quality rules: text counts against fixed limits, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed single words, word pairs and character
four-grams (over UTF-8 bytes). A text's features are the shares of its n-grams, so its
length does not matter. A quarter of the training rows is kept apart to calibrate the
probability that is then held against a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.text import Words, hash_words, segment_sum, small_slices, split_words, text_bytes

BITS = 17
KINDS = 3
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_QUALITY = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_buckets(texts: pa.Array, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the buckets of all texts end to end, and their number by text."""
    hashed = hash_words(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    owners = words.owners
    pair = owners[1:] == owners[:-1]
    pairs = (hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:])[pair]
    data, sizes = text_bytes(texts)
    wide = data.astype(np.uint32)
    grams = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) if len(wide) > 3 else np.zeros(0, np.uint32)
    ends = np.cumsum(sizes)
    inside = np.ones(len(grams), bool)
    for back in range(1, 4):  # four-grams that would reach into the next text
        cut = ends[:-1] - back
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    grams = (grams[inside] * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    starts = np.concatenate([[0], np.cumsum(inside)])
    limits = np.minimum(np.concatenate([[0], ends]), len(inside))
    shift = np.uint64(64 - BITS)
    scramble = np.uint64(0xD6E8FEB86659FD93)
    return [((hashed * scramble >> shift).astype(np.int32), words.counts),
            ((pairs * scramble >> shift).astype(np.int32), np.maximum(words.counts - 1, 0)),
            (grams.astype(np.int32), np.diff(starts[limits]))]


@dataclass(frozen=True)
class NgramModel:
    """Weights of each kind's buckets, bias, and the calibration (slope, shift) of the margin."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, texts: pa.Array, words: Words) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for weights, (buckets, counts) in zip(self.weights, ngram_buckets(texts, words)):
            total += segment_sum(weights[buckets], counts) / np.maximum(counts, 1)
        return total

    def probability(self, texts: pa.Array, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(texts, words) + self.shift, -30, 30)))


def fit_ngram_model(texts: pa.Array, labels: np.ndarray, rounds: int = 80, rate: float = 0.5,
                    penalty: float = 1e-6) -> NgramModel:
    """Fit on three quarters of the rows, calibrate on the last quarter."""
    size, bias = 1 << BITS, 0.0
    weights = np.zeros((KINDS, size), np.float32)
    for_fit = len(texts) - len(texts) // 4
    rows, columns, values, at = [], [], [], 0
    for part in small_slices(texts.slice(0, for_fit)):
        for kind, (buckets, counts) in enumerate(ngram_buckets(part, split_words(part))):
            owners = np.repeat(np.arange(len(part)), counts)
            keys, times = np.unique(owners * size + buckets, return_counts=True)
            rows.append((keys // size + at).astype(np.int32))
            columns.append((keys % size + kind * size).astype(np.int32))
            values.append((times / counts[keys // size]).astype(np.float32))
        at += len(part)
    if rows:
        row, column_, value = (np.concatenate(x) for x in (rows, columns, values))
        flat, moments, y = np.zeros(KINDS * size + 1), np.zeros((2, KINDS * size + 1)), labels[:for_fit]
        for step in range(1, rounds + 1):
            margin = np.bincount(row, flat[column_] * value, for_fit) + flat[-1]
            error = y - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            slope = np.append(np.bincount(column_, error[row] * value, KINDS * size), error.sum()) / for_fit
            slope[:-1] -= penalty * flat[:-1]
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.01 * (slope ** 2 - moments[1])
            flat += rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-7)
        weights, bias = flat[:-1].reshape(KINDS, size).astype(np.float32), float(flat[-1])
    model = NgramModel(weights, bias)
    rest = texts.slice(for_fit)
    if not len(rest):
        return model
    margins = np.concatenate([model.margin(part, split_words(part)) for part in small_slices(rest)])
    return NgramModel(weights, bias, *_calibrate(margins, labels[for_fit:]))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of labels over margins, with the labels drawn
    a little towards each other so that separable rows give finite values."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = max(float(np.abs(margins).max()), 1e-9)
    x, found = np.stack([margins / scale, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        found += np.linalg.solve(curve, x.T @ (target - chance) - 1e-3 * found)
    return float(found[0] / scale), float(found[1])


def text_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """The ``COUNTS`` of every text."""
    codes = words.codes

    def total(of_word: pa.Array) -> np.ndarray:
        return segment_sum(of_word.to_numpy(zero_copy_only=False).astype(np.int64)[codes], words.counts)

    return [words.counts, total(pc.utf8_length(words.vocabulary)),
            total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
            np.array([_repeated_lines(t) if t and "\n" in t else 0 for t in texts.to_pylist()], np.int64),
            _repeated_words(words)]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Words inside a three-word window that its text holds twice or more."""
    import pandas as pd

    codes, owners, size = words.codes.astype(np.int64), words.owners, max(len(words.vocabulary), 1)
    marked = np.zeros(len(codes), bool)
    if len(codes) > 2:
        first = np.flatnonzero(owners[2:] == owners[:-2])
        pair = pd.factorize(codes[first] * size + codes[first + 1])[0]
        window = pd.factorize(pair * size + codes[first + 2])[0]
        own = pd.factorize(window * len(words.counts) + owners[first])[0]
        again = first[np.bincount(own)[own] > 1] if len(own) else first
        for i in range(3):
            marked[again + i] = True
    return segment_sum(marked, words.counts)


def judge(text: Column, model: NgramModel, least_words: int = LEAST_WORDS,
          most_repeated_percent: int = MOST_REPEATED_PERCENT, least_quality: float = LEAST_QUALITY) -> Column:
    """Struct of the ``COUNTS``, ``quality`` (probability that the text is good), ``base_failed``
    (too few words, or too many in repeated windows) and ``kept``. A null text has no words."""

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",quality:double,base_failed:boolean,kept:boolean>")
    def verdict(texts: pa.Array) -> pa.Array:
        found = [[np.zeros(0, np.int64)] * len(COUNTS) + [np.zeros(0)]]
        for part in small_slices(texts):
            words = split_words(part)
            found.append([*text_counts(part, words), model.probability(part, words)])
        columns = [np.concatenate(c) for c in zip(*found)]
        failed = (columns[0] < least_words) | (100 * columns[4] > most_repeated_percent * columns[0])
        columns += [failed, ~failed & (columns[5] >= least_quality)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "quality", "base_failed", "kept"])

    return verdict(text)
