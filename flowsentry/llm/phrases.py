"""The strongest word collocations of every language, by best-first branch and bound.

A phrase grows from its first word, one word at a time. Cutting it behind that word shows
that no phrase scores above ``1000 * n / f(first word)``, so rare first words promise most.
The search grows them first, in waves of rising word frequency, and leaves a language as soon
as its last wanted phrase scores above the bound of everything not grown yet. Frequent words,
which hold most of the text, are then never grown.

The text is read once into slices of word codes. Each step is one pass over the slices that
counts phrases inside the tasks and adds the counts up in a shuffle. Bitmaps of bounded size
tell the tasks which phrases can still reach the least count; a false positive costs time, never
a wrong count, because all sums are grouped by the phrases' own text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.storage import written
from flowsentry.llm.text import give_back_memory, hash_words, small_slices, split_words

BREAKS = r"[.,;:!?\x0A-\x0D]"
BREAK = ","  # never part of a word
LONGEST = 5
WAVES = (1 / 2,)  # below which share of the frequent words' occurrences each wave but the last grows words
NO_LANGUAGE = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)
BITMAP_BITS = 25  # 4 MB
BATCH_PHRASES = 50_000  # handed to Spark at once
BATCH_SLICES = 1  # handed to Python at once; a slice holds megabytes
STEPS = ((2,), (3,), (4, 5))  # phrase sizes counted in one pass; few phrases of three words are frequent
LAST_PARTS = {size: f"last{size}" for size in range(2, LONGEST)}  # columns with the hashes of a phrase's last words
COUNTED = ", ".join(["lang string", "phrase string", "size int", "hash bigint",
                     *(f"{name} bigint" for name in LAST_PARTS.values()), "f bigint"])


def top_phrases(docs: DataFrame, least: int = 100, top: int = 2000, text_column: str = "text",
                lang_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` best phrases of two to five words.

    A phrase occurs ``a`` times, at least ``least``; its weakest cut leaves parts that occur ``l`` and ``r``
    times among ``n`` words, which scores ``floor(1000 * a * n / (l * r))``. Phrases do not cross
    punctuation or line ends. A phrase that occurs only inside a longer one, both frequent enough, is left
    out. Ties go to the larger ``a``, then to the phrase first in byte order. Null texts hold no words,
    null languages count as ``und``, repeated rows count each time, and other columns are not read."""
    slices = word_slices(docs, text_column, lang_column)
    words = _written_from_slices(_added(slices.mapInArrow(_count_words, COUNTED)), "words")
    totals = written(words.groupBy("lang").agg(F.sum("f").alias("n")), "words")
    words = words.where(F.col("f") >= least).withColumn("width", F.floor(F.log2("f")))
    waves = written(_waves(words), "waves")
    words = written(words.join(waves, ["lang", "width"]), "words")
    frequent = bitmap(words)
    found = None
    for wave in range(len(WAVES) + 1):
        if found is not None:
            left = written(_unsettled(found, totals, waves, wave, top), "languages")
            if left.isEmpty():
                break
            slices, words = (table.join(left, "lang", "left_semi") for table in (slices, words))
        grown = _grow(slices, words.where(F.col("wave") == wave), frequent, least)
        settled = written(_settle(grown, slices, words, totals, frequent), "phrases")
        found = settled if found is None else found.unionByName(settled)
    return _best(found, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def word_slices(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, words, codes): runs of texts of one language as 32-bit codes into their distinct
    words; -1 stands where a phrase must end. Written once, so no later pass splits text again."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.columns
            for lang in pc.unique(langs).to_pylist():
                for part in small_slices(texts.filter(pc.equal(langs, lang))):
                    part = pc.replace_substring_regex(pc.fill_null(part, ""), BREAKS, f" {BREAK} ")
                    words = split_words(pc.binary_join_element_wise(part, BREAK, " "), lower=True)
                    at = pc.index(words.vocabulary, BREAK).as_py()
                    codes = np.where(words.codes == at, -1, words.codes).astype("<i4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([words.vocabulary.to_pylist()]), pa.array([codes.tobytes()])],
                        ["lang", "words", "codes"])

    plain = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE)), F.col(text_column))
    return written(plain.mapInArrow(cut, "lang string, words array<string>, codes binary"), "slices")


@dataclass
class Slice:
    """One slice in a task, with the hashes of the phrases at each place, built up by length."""

    lang: str
    words: pa.Array
    codes: np.ndarray

    def __post_init__(self):
        self.seed = hash_words(pa.array([self.lang]))
        self.word_hashes = hash_words(self.words) if len(self.words) else np.zeros(1, np.uint64)
        self.inside = self.codes >= 0
        self.hashes = [np.full(len(self.codes) + 1, self.seed[0])]

    def hash(self, size: int) -> np.ndarray:
        """Hash of the phrase of ``size`` words at each place; meaningless across a break."""
        while len(self.hashes) <= size:
            k = len(self.hashes)
            self.hashes.append(self.hashes[-1][:len(self.codes) - k + 1] * MIX + self.word_hashes[self.codes[k - 1:]])
        return self.hashes[size]

    def counts(self, places: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        """The distinct phrases of ``size`` words at the given places and how often they occur there, in small batches."""
        first, times = np.arange(len(places)), np.ones(len(places), np.int64)
        key = np.zeros(len(places), np.int64)
        for k in range(size):
            key = key * (len(self.words) + 1) + self.codes[places + k]
            _, first, key, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        for start in range(0, len(first), BATCH_PHRASES):
            part = slice(start, start + BATCH_PHRASES)
            yield self._counted(places[first[part]], times[part], size)

    def _counted(self, at: np.ndarray, times: np.ndarray, size: int) -> pa.RecordBatch:
        parts = [self.words.take(pa.array(self.codes[at + k])) for k in range(size)]
        lasts = [pa.array(self.hash(last)[at + size - last].view(np.int64)) if last < size else pa.nulls(len(at), pa.int64())
                 for last in LAST_PARTS]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * len(at), pa.string()), pc.binary_join_element_wise(*parts, " "),
             pa.array(np.full(len(at), size, np.int32)), pa.array(self.hash(size)[at].view(np.int64)), *lasts, pa.array(times)],
            ["lang", "phrase", "size", "hash", *LAST_PARTS.values(), "f"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        for i in range(len(batch)):
            yield Slice(batch.column(0)[i].as_py(), batch.column(1)[i].values, np.frombuffer(batch.column(2)[i].as_buffer(), "<i4"))
            give_back_memory()


def _written_from_slices(counted: DataFrame, purpose: str) -> DataFrame:
    """Write a table counted from slices. Spark cuts its batches by rows, and with the usual number of
    rows a task would hold all of its slices at once, outside the heap and again in Python."""
    conf, name = counted.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    conf.set(name, str(BATCH_SLICES))
    try:
        return written(counted, purpose)
    finally:
        conf.set(name, before)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        yield from part.counts(np.flatnonzero(part.inside), 1)


def _added(counts: DataFrame) -> DataFrame:
    same = [F.first(name).alias(name) for name in ("size", "hash", *LAST_PARTS.values())]
    return counts.groupBy("lang", "phrase").agg(*same, F.sum("f").alias("f"))


def bitmap(hashed: DataFrame) -> np.ndarray:
    """A bitmap, in bytes, of the upper ``BITMAP_BITS`` bits of all hashes. A few tasks make one each."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << BITMAP_BITS, bool)
        for batch in batches:
            found[batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(np.packbits(found, bitorder="little").tobytes(), 1)])], ["bits"])

    found = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in hashed.select("hash").where("hash is not null").coalesce(16).mapInArrow(mark, "bits binary").collect():
        found |= np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return found


def within(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _waves(words: DataFrame) -> DataFrame:
    """(lang, width, wave): the wave in which words that occur 2^width times or more are grown."""
    widths = words.groupBy("lang", "width").agg(F.sum("f").alias("f"))
    every = Window.partitionBy("lang")
    below = F.coalesce(F.sum("f").over(every.orderBy("width").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = below / F.sum("f").over(every)
    return widths.select("lang", "width", sum((share >= edge).cast("int") for edge in WAVES).alias("wave"))


def _grow(slices: DataFrame, first: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """All phrases of two words or more that start with one of the ``first`` words and occur often enough."""
    grown, prefixes = None, [bitmap(first)]
    for sizes in STEPS:
        def count(batches: Iterator[pa.RecordBatch], sizes=sizes, prefixes=tuple(prefixes)) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                usable = np.append(part.inside & within(frequent, part.hash(1)[:len(part.codes)]), np.zeros(LONGEST, bool))
                places = np.flatnonzero(part.inside)
                for size in range(2, sizes[-1] + 1):
                    places = places[usable[places + size - 1]]
                    if size <= len(prefixes) + 1:
                        places = places[within(prefixes[size - 2], part.hash(size - 1)[places])]
                    if size in sizes:
                        yield from part.counts(places, size)

        longer = _written_from_slices(_added(slices.mapInArrow(count, COUNTED)).where(F.col("f") >= least), "phrases")
        grown = longer if grown is None else grown.unionByName(longer)
        if sizes != STEPS[-1]:
            prefixes.append(bitmap(longer))
    return grown


def _settle(grown: DataFrame, slices: DataFrame, words: DataFrame, totals: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Scores of the grown phrases, without those that a longer phrase holds each time they occur.

    One more pass counts what growing from the first word leaves open: the phrases' last parts,
    and the phrases with one more word in front."""
    last_parts = bitmap(grown.select(F.explode(F.array(*LAST_PARTS.values())).alias("hash")))
    phrases = bitmap(grown)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            usable = part.inside & within(frequent, part.hash(1)[:len(part.codes)])
            for size in range(2, LONGEST + 1):
                ends = max(len(part.codes) - size + 1, 0)
                places = np.flatnonzero(np.logical_and.reduce([usable[k:ends + k] for k in range(size)]))
                wanted = within(last_parts, part.hash(size)[places])
                if size > 2:
                    wanted |= within(phrases, part.hash(size - 1)[places + 1])
                yield from part.counts(places[wanted], size)

    around = _added(slices.mapInArrow(count, COUNTED))
    known = _written_from_slices(around.select("lang", "phrase", "size", "f").unionByName(grown.select("lang", "phrase", "size", "f"))
                                 .dropDuplicates(["lang", "phrase"]), "phrases")
    longer = known.where("size > 2")
    held = (longer.select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase"), "f")
            .unionByName(longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"), "f"))
            .groupBy("lang", "phrase").agg(F.max("f").alias("held")))
    kept = (grown.select("lang", "phrase", "size", F.col("f").alias("a")).join(held, ["lang", "phrase"], "left")
            .where("held is null or held < a").drop("held"))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("start"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    known = known.select("lang", "phrase", "f").unionByName(words.select("lang", "phrase", "f"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("start"), F.col("f").alias("l")), ["lang", "start"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    score = F.expr("(1000 * a * cast(n as decimal(38, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.cast("bigint").alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")


def _best(found: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every language. Parts of a language are cut down first, so
    that no task sorts all phrases of a large one."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"))
        found = found.where(F.col("rank") <= top)
    return found


def _unsettled(found: DataFrame, totals: DataFrame, waves: DataFrame, wave: int, top: int) -> DataFrame:
    """Languages in which a phrase not grown yet could still reach the first ``top``."""
    next_count = waves.where(F.col("wave") >= wave).groupBy("lang").agg(F.min("width").alias("width"))
    last = _best(found, top).where(F.col("rank") == top).select("lang", "score")
    bound = F.floor(1000 * F.col("n") / F.pow(F.lit(2.0), "width"))
    return next_count.join(totals, "lang").join(last, "lang", "left").where(F.col("score").isNull() | (bound >= F.col("score"))).select("lang")
