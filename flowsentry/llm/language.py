"""Language identification with unigram piece models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by the forward algorithm;
a text's is the product over its words. Fitting runs expectation-maximisation over the
same sums. Words may be of any length: sums over long ones are kept as a value and a logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.pieces import MARKER, load_model
from flowsentry.llm.text import segment_sum, small_slices, split_words

LONG_WORD = 24
UNKNOWN = "und"
EDGES = ".,;:!?\"'()[]{}<>*#&%$|"
BASE = np.uint64(0x9E3779B97F4A7C15)
BITMAP_BITS = 20
BLOCK_CHARS = 480_000
SLICE_BYTES = 32 << 20


@lru_cache(maxsize=2)
def piece_table(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the vocabulary's lower-case pieces, a bitmap of their upper bits that
    tells most other strings apart at once, and the length of the longest piece."""
    processor = load_model(vocabulary)
    texts = {processor.id_to_piece(i).lower() for i in range(processor.get_piece_size())
             if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))}
    hashes = np.unique(np.array([_hash(t) for t in texts], np.uint64))
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[hashes >> np.uint64(64 - BITMAP_BITS)] = True
    return hashes, bitmap, max(map(len, texts))


def _hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * int(BASE) + ord(c) + 1) % 2 ** 64
    return value


@dataclass(frozen=True)
class Lattice:
    """Words as rows of characters: ``pieces[k][w, i]`` is the piece of length k+1 that starts
    at character i of word w, or -1; ``sizes`` are the words' lengths."""

    pieces: list[np.ndarray]
    sizes: np.ndarray


def lattice(words: list[str], vocabulary: bytes) -> Lattice:
    hashes, bitmap, longest = piece_table(vocabulary)
    sizes = np.array([len(w) for w in words], np.int64)
    width = int(sizes.max()) if len(sizes) else 0
    chars = np.array(words, dtype=f"U{max(width, 1)}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    pieces, value = [], np.zeros_like(chars)
    for k in range(min(longest, width)):
        value = value[:, :width - k] * BASE + chars[:, k:] + np.uint64(1)
        inside = np.arange(width - k) + k < sizes[:, None]
        likely = np.nonzero(bitmap[value >> np.uint64(64 - BITMAP_BITS)] & inside)
        at = np.minimum(np.searchsorted(hashes, value[likely]), len(hashes) - 1)
        found = np.full(value.shape, -1, np.int32)
        found[likely] = np.where(hashes[at] == value[likely], at, -1)
        if not k:  # a character outside the vocabulary is a piece of its own, shared by all such
            found[(found < 0) & inside] = len(hashes)
        pieces.append(found)
        value = value[:, :width - k]
    return Lattice(pieces, sizes)


def forward(cut: Lattice, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """alpha[i, w, l] and its scale: exp(scale) * alpha is the probability in language l of the
    first i characters of word w, over all cuts. Short words need no scale."""
    padded = np.vstack([chance, np.zeros(chance.shape[1])])  # piece -1
    width = len(cut.pieces[0][0]) if cut.pieces and len(cut.sizes) else 0
    alpha = np.zeros((width + 1, len(cut.sizes), chance.shape[1]))
    scale = np.zeros_like(alpha) if width > LONG_WORD else np.zeros((width + 1, 1, 1))
    alpha[0] = 1
    for end in range(1, width + 1):
        for k in range(min(end, len(cut.pieces))):
            start = end - k - 1
            before = alpha[start] * np.exp(scale[start] - scale[end - 1]) if width > LONG_WORD and k else alpha[start]
            alpha[end] += before * padded[cut.pieces[k][:, start]]
        if width > LONG_WORD:
            _rescale(alpha, scale, end, end - 1)
    return alpha, scale


def _rescale(values: np.ndarray, scale: np.ndarray, at: int, before: int) -> None:
    size = np.where(values[at] > 0, values[at], 1)
    values[at] /= size
    scale[at] = scale[before] + np.log(size)


def blocks(words: list[str], vocabulary: bytes) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Words of like length together, about ``BLOCK_CHARS`` characters at a time."""
    order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")[::-1]
    at = 0
    while at < len(order):
        block = order[at:at + max(1, BLOCK_CHARS // max(len(words[order[at]]), 1))]
        yield block, lattice([words[i] for i in block], vocabulary)
        at += len(block)


def plain_words(vocabulary: pa.Array) -> list[str]:
    """Lower-case words without punctuation at their ends, behind a marker."""
    return [MARKER + w for w in pc.utf8_lower(pc.ascii_trim(vocabulary, EDGES)).to_pylist()]


@dataclass(frozen=True)
class PieceModel:
    """Languages, and the probability of each piece (row) in each language (column)."""

    languages: tuple[str, ...]
    chance: np.ndarray

    def word_logs(self, vocabulary: pa.Array, pieces: bytes) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        words = plain_words(vocabulary)
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        logs = np.zeros((len(distinct), len(self.languages)))
        for block, cut in blocks(list(distinct), pieces):
            alpha, scale = forward(cut, self.chance)
            at = np.arange(len(cut.sizes))
            logs[block] = np.log(alpha[cut.sizes, at]) + (scale[cut.sizes, at] if len(scale[0]) == len(at) else 0)
        return logs[[distinct[w] for w in words]]


def fit_pieces(texts: pa.Array, languages: list[str], pieces: bytes, rounds: int = 4) -> PieceModel:
    """Fit every language's piece probabilities to its texts by expectation-maximisation."""
    names, n = tuple(sorted(set(languages))), len(piece_table(pieces)[0]) + 1
    chance = np.full((n, len(names)), 1 / n)
    for column, name in enumerate(names):
        words = split_words(texts.filter(pa.array([x == name for x in languages])))
        times: dict[str, int] = {}
        for word, count in zip(plain_words(words.vocabulary), np.bincount(words.codes, minlength=len(words.vocabulary)).tolist()):
            times[word] = times.get(word, 0) + count
        weights = np.array(list(times.values()), float)
        cuts = [(cut, weights[block]) for block, cut in blocks(list(times), pieces)]
        for _ in range(rounds):
            expected = np.full(n + 1, 0.1)
            for cut, weight in cuts:
                _expect(cut, weight, chance[:, column], expected)
            chance[:, column] = expected[:-1] / expected[:-1].sum()
    return PieceModel(names, chance)


def _expect(cut: Lattice, weight: np.ndarray, chance: np.ndarray, expected: np.ndarray) -> None:
    """Add the expected uses of every piece, by the forward and backward sums."""
    alpha, scale = (values[:, :, 0] for values in forward(cut, chance[:, None]))
    width, at, padded, long = len(alpha) - 1, np.arange(len(cut.sizes)), np.append(chance, 0), len(alpha) - 1 > LONG_WORD
    beta, back = np.zeros_like(alpha), np.zeros_like(scale)
    beta[cut.sizes, at] = 1
    whole = scale[cut.sizes, at] if long else 0
    share = weight / alpha[cut.sizes, at]
    for start in range(width - 1, -1, -1):
        times = share * np.exp(scale[start] + back[start + 1] - whole) if long else share
        for k in range(min(width - start, len(cut.pieces))):
            piece, end = cut.pieces[k][:, start], start + k + 1
            onward = padded[piece] * beta[end]
            if long and k:
                onward *= np.exp(back[end] - back[start + 1])
            beta[start] += onward
            expected += np.bincount(np.where(piece < 0, len(chance), piece), alpha[start] * onward * times, len(expected))
        if long:
            _rescale(beta, back, start, start + 1)


def identify(text: Column, model: PieceModel, pieces: bytes) -> Column:
    """Struct of the likeliest ``language`` and its probability ``score`` among those learned;
    ``und`` and 0 for a null text, one without a letter, or a model without languages."""

    @F.arrow_udf("struct<language:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        if not model.languages:
            names, scores, texts = [UNKNOWN] * len(texts), [np.zeros(len(texts))], texts[:0]
        for part in small_slices(texts, SLICE_BYTES):
            words = split_words(part)
            logs = model.word_logs(words.vocabulary, pieces)
            total = np.stack([segment_sum(logs[words.codes, i], words.counts) for i in range(logs.shape[1])], axis=1)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            lettered = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = share.argmax(axis=1)
            names += [model.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)]
            scores.append(np.where(lettered, share[np.arange(len(best)), best], 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["language", "score"])

    return guess(text)
