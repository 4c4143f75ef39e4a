"""Toxicity by multiple-instance learning.

Only documents carry labels, but toxicity sits in sentences. Each sentence gets a
probability from its words and their beginnings (insults come in inflected forms), and a
document is toxic unless all its sentences are clean: P = 1 - product(1 - p). Training passes the documents' labels through this noisy-or to the
word weights, so the model can point to the sentences that made a document toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.text import Words, hash_words, segment_sum, small_slices, split_words

BUCKETS = 1 << 18
BEGINNINGS = range(3, 9)
EDGES = ".,;:!?\"'()[]{}<>*#&%$|_-"


@dataclass(frozen=True)
class ToxicWords:
    """A weight for each hashed word or beginning, and the bias of a sentence."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Sentences:
    """``features`` has the buckets of every word of the vocabulary, ``BUCKETS`` where it has none."""

    words: Words
    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Sentences are runs of words up to one that ends in a full stop, ``!`` or ``?``."""
    words = split_words(texts)
    plain = pc.utf8_lower(pc.ascii_trim(words.vocabulary, EDGES))
    length = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    features = [np.where(length > 0, hash_words(plain) % BUCKETS, BUCKETS)]
    for n in BEGINNINGS:
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "", "-")
        features.append(np.where(length >= n, hash_words(start) % BUCKETS, BUCKETS))
    ends = pc.match_substring_regex(words.vocabulary, r"[.!?]$").to_numpy(zero_copy_only=False)[words.codes].astype(bool)
    last = np.cumsum(words.counts)[words.counts > 0] - 1
    ends[last] = True
    return Sentences(words, np.stack(features, axis=1).astype(np.int32), np.diff(np.concatenate([[-1], np.flatnonzero(ends)])), segment_sum(ends, words.counts))


def _chances(sentences: Sentences, weights: np.ndarray, bias: float) -> np.ndarray:
    by_word = np.append(weights, 0)[sentences.features].sum(axis=1)
    total = segment_sum(by_word[sentences.words.codes], sentences.sizes) + bias
    return 1 / (1 + np.exp(-np.clip(total, -20, 20)))


def _noisy_or(chances: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return 1 - np.exp(segment_sum(np.log1p(-chances), per_text))


def fit_toxic_words(texts: pa.Array, labels: np.ndarray, rounds: int = 150, rate: float = 0.1,
                    penalty: float = 3e-4, least_texts: int = 5) -> ToxicWords:
    """Fit word weights to document labels by full-batch Adam steps on the log loss.

    Words in fewer than ``least_texts`` texts keep weight 0."""
    s = split_sentences(texts)
    texts_of_word = np.unique(s.words.owners * len(s.words.vocabulary) + s.words.codes) % max(len(s.words.vocabulary), 1)
    word_texts = np.bincount(texts_of_word, minlength=len(s.words.vocabulary))
    wide = np.repeat(word_texts, s.features.shape[1])
    common = np.bincount(s.features.ravel(), wide, BUCKETS + 1)[:-1] >= least_texts
    values, moments = np.zeros(BUCKETS + 1), np.zeros((2, BUCKETS + 1))
    values[-1] = -6.0
    n = max(len(labels), 1)
    for step in range(1, rounds + 1):
        chances = _chances(s, values[:-1], values[-1])
        whole = np.clip(_noisy_or(chances, s.per_text), 1e-9, 1 - 1e-9)
        pull = np.repeat(np.where(labels == 1, (1 - whole) / whole, -1.0), s.per_text) * chances
        slope = np.zeros(BUCKETS + 1)
        by_word = np.bincount(s.words.codes, np.repeat(pull, s.sizes), len(s.words.vocabulary))
        by_feature = np.bincount(s.features.ravel(), np.repeat(by_word, s.features.shape[1]), BUCKETS + 1)
        slope[:-1] = by_feature[:-1] * common / n
        slope[-1] = pull.sum() / n
        slope[:-1] -= penalty * np.sign(values[:-1])
        moments[0] += 0.1 * (slope - moments[0])
        moments[1] += 0.01 * (slope ** 2 - moments[1])
        values += rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-7)
    return ToxicWords(values[:-1].astype(np.float32), float(values[-1]))


def toxicity(text: Column, model: ToxicWords, sentence_limit: float = 0.5) -> Column:
    """Struct of a text's toxicity ``score`` and its ``offending`` sentences with their own
    probability, from ``sentence_limit`` up. A text without words scores 0."""

    @F.arrow_udf("struct<score:double,offending:array<struct<sentence:string,probability:double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, found = [], []
        for part in small_slices(texts):
            s = split_sentences(part)
            chances = _chances(s, model.weights, model.bias)
            scores.append(_noisy_or(chances, s.per_text))
            owner, ends = np.repeat(np.arange(len(part)), s.per_text), np.cumsum(s.sizes)
            lists: list[list[dict]] = [[] for _ in range(len(part))]
            for i in np.flatnonzero(chances >= sentence_limit):
                said = s.words.vocabulary.take(pa.array(s.words.codes[ends[i] - s.sizes[i]:ends[i]]))
                lists[owner[i]].append({"sentence": " ".join(said.to_pylist()), "probability": float(chances[i])})
            found += lists
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("probability", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(found, kind)], ["score", "offending"])

    return judge(text)
