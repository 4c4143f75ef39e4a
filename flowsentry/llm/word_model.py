"""A hierarchical Pitman-Yor language model over words in context, fitted to all training documents.

Every word is a restaurant for the tokens that follow it. Their tables are customers of one
shared word restaurant. A new table there orders a word from the spelling model or, more
often, evenly from the known words and one place for any unknown word. The spelling model is
a hierarchy of byte restaurants: one for each context of two bytes, whose tables are customers
of the one-byte context they share, and so on down to a uniform choice.

Each Gibbs sweep seats the customers of every pair of words anew, given the tables that the
sweep before left, then the words' customers, then the letters that their tables order. A pair
that occurs once always has one table, so sweeps read only the pairs that repeat. Words and
pairs stay in Spark tables; only counts of byte triples, at most 2^24 whatever the corpus, reach
the driver. Predictive probabilities are averaged over the sweeps after the first.

To score, documents keep their tokens as codes into a vocabulary of their block (a run of
rows of one task), and each block gets back the values of its own words and pairs alone.
In the tables of pairs a 64-bit hash stands for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.storage import written
from flowsentry.llm.text import hash_words, segment_sum, small_slices, split_words, text_bytes

BLOCK_BYTES = 32 << 20
SWEEPS = 3
STRENGTH = 1.0
STRENGTHS = np.geomspace(0.1, 1000, 41)
SPELLED = 0.2
CELLS = 8
PAIRS_AT_ONCE = 1 << 19
SPREAD = np.uint64(64)
BYTE_DISCOUNT = 0.5
STEP = np.uint64(0x9E3779B97F4A7C15)
END = ""


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds and the step alone."""
    x = seeds + np.uint64(step * int(STEP) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2 ** 53 + 2 ** -54


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Number of tables for each dish after its customers sat down one by one.

    With i customers at t tables, the next opens a table with probability
    pull / (i - discount * t + pull). Where many customers sit, the wait for the next new
    table is drawn at once instead of customer by customer."""
    tables, seated = (customers > 0).astype(float), np.ones(len(customers))
    active, step = np.flatnonzero(customers > 1), 0
    while len(active):
        step += 1
        draw, a = uniform(seeds[active], step), pull[active]
        free = seated[active] - discount * tables[active]
        opens = draw < a / (free + a)
        shift = (a - 1) / 2
        with np.errstate(over="ignore", divide="ignore"):
            wait = np.floor(np.maximum((free + shift) * draw ** (-1 / a) - shift - free, 0))
        single = free < 4
        after = np.where(single, seated[active] + 1, seated[active] + wait + 1)
        new = np.where(single, opens, after <= customers[active])
        tables[active] += new
        seated[active] = after
        active = active[after < customers[active]]
    return tables


@dataclass(frozen=True)
class Spelling:
    """Predictive byte probabilities: ``triples`` with their own share, the share that each
    two-byte context leaves to its parent, and the parents' probabilities."""

    triples: np.ndarray
    own: np.ndarray
    left: np.ndarray
    pairs: np.ndarray

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log of the probability that the model spells each word and ends it."""
        keys, sizes = byte_triples(words)
        at = np.minimum(np.searchsorted(self.triples, keys), len(self.triples) - 1)
        own = np.where(self.triples[at] == keys, self.own[at], 0)
        return segment_sum(np.log(own + self.left[keys >> 8] * self.pairs[keys & 0xFFFF]), sizes)


def byte_triples(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word and its end (0) with the two bytes before it, as one number."""
    data, sizes = text_bytes(pc.binary_join_element_wise(words, "\0", ""))
    data = data.astype(np.int32)
    before = np.concatenate([[0], data[:-1]]).astype(np.int32) if len(data) else data
    second = np.concatenate([[0, 0], data[:-2]]).astype(np.int32)[:len(data)]
    second[np.cumsum(sizes) - sizes] = 0
    return second << 16 | before << 8 | data, sizes


def _shares(keys: np.ndarray, count: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each dish's own share of its context's restaurant, and the share left to the parent."""
    context, size = keys >> 8, (int(keys.max()) >> 8) + 1
    total = STRENGTH + np.bincount(context, count, size)
    return ((count - BYTE_DISCOUNT * tables) / total[context],
            (STRENGTH + BYTE_DISCOUNT * np.bincount(context, tables, size)) / total)


def fit_spelling(triples: np.ndarray, customers: np.ndarray, seed: int, sweeps: int = 4) -> Spelling:
    """Seat the customers of every two-byte context, their tables in the one-byte context that
    contexts share as parent, and those tables in the restaurant of single bytes."""
    pairs, to_pair = np.unique(triples & 0xFFFF, return_inverse=True)
    singles, to_single = np.unique(pairs & 0xFF, return_inverse=True)
    keys, tables = (triples, pairs, singles), [np.ones(len(k)) for k in (triples, pairs, singles)]
    counts = [customers.astype(float), np.bincount(to_pair, tables[0]), np.bincount(to_single, tables[1])]
    for sweep in range(sweeps):
        own, left = _shares(singles, counts[2], tables[2])
        single_chance = own + left[0] / 256
        own, left = _shares(pairs, counts[1], tables[1])
        pair_chance = own + left[pairs >> 8] * single_chance[to_single]
        for level, parent in enumerate((pair_chance[to_pair], single_chance[to_single], np.full(len(singles), 1 / 256))):
            context = keys[level] >> 8
            pull = (STRENGTH + BYTE_DISCOUNT * np.bincount(context, tables[level])[context]) * parent
            seeds = keys[level].astype(np.uint64) * STEP + np.uint64(seed * 1000 + sweep * 10 + level)
            tables[level] = seat(counts[level], pull, BYTE_DISCOUNT, seeds)
            if level < 2:
                counts[level + 1] = np.bincount((to_pair, to_single)[level], tables[level])
    own, left = _shares(singles, counts[2], tables[2])
    of_byte = np.full(1 << 8, left[0] / 256)
    of_byte[singles] += own
    own, left = _shares(pairs, counts[1], tables[1])
    of_pair = np.outer(np.append(left, np.ones(256 - len(left))), of_byte).ravel()
    of_pair[pairs] += own
    own, left = _shares(triples, counts[0], tables[0])
    return Spelling(triples, own, np.append(left, np.ones((1 << 16) - len(left))), of_pair)


@dataclass(frozen=True)
class Seating:
    """What a sweep leaves behind for the next: customers and tables of the word restaurant, the
    strength of its contexts that fits their tables best, and the spelling model."""

    customers: float
    tables: float
    strength: float
    spelling: Spelling


@dataclass(frozen=True)
class WordModel:
    """Totals of the training tokens, the discounts of the word restaurant and of its contexts, and the
    seatings: the first start the chain, and those after the second are samples to average over."""

    tokens: int
    types: int
    discount: float
    pair_discount: float
    seatings: tuple[Seating, ...]

    def ordered(self, words: pa.Array, seating: Seating) -> np.ndarray:
        """Weight of a new table for each word."""
        chance = SPELLED * np.exp(seating.spelling.log_probability(words)) + (1 - SPELLED) / (self.types + 1)
        return (STRENGTH + self.discount * seating.tables) * chance

    def word_tables(self, words: pa.Array, customers: np.ndarray, sweep: int) -> np.ndarray:
        """Tables of each word in a sweep, given the seating before it; one each at the start."""
        if not sweep:
            return (customers > 0).astype(float)
        pull = self.ordered(words, self.seatings[sweep - 1])
        return seat(customers, pull, self.discount, hash_words(words) + np.uint64(sweep))

    def word_chance(self, words: pa.Array, customers: np.ndarray, sweep: int) -> np.ndarray:
        """Each word's probability in the word restaurant after a sweep."""
        own = customers - self.discount * self.word_tables(words, customers, sweep)
        return (own + self.ordered(words, self.seatings[sweep])) / (STRENGTH + self.seatings[sweep].customers)

    def pair_log_probability(self, times: np.ndarray, seeds: np.ndarray, before: np.ndarray, word: np.ndarray,
                             values: np.ndarray, followed: np.ndarray) -> np.ndarray:
        """Base-10 log of each pair's probability of its second word after its first, averaged over the sweeps
        after the first. ``before`` and ``word`` are the words' rows in ``values`` (each sweep's chance, then each
        sweep's pull) and ``followed``, the number of tokens after each word."""
        sweeps, total = len(self.seatings), np.zeros(len(times))
        kept, repeated = range(min(2, sweeps - 1), sweeps), np.flatnonzero(times > 1)
        for sweep in kept:
            tables = (times > 0).astype(float)
            if sweep:
                old = values[before[repeated], sweeps + sweep - 1].astype(float) * values[word[repeated], sweep - 1]
                tables[repeated] = seat(times[repeated], old, self.pair_discount, seeds[repeated] + np.uint64(sweep))
            weight = times - self.pair_discount * tables + values[before, sweeps + sweep].astype(float) * values[word, sweep]
            total += weight / (self.seatings[sweep].strength + followed[before])
        return np.log10(total / len(kept))

    def base_log_probability(self, customers: np.ndarray) -> np.ndarray:
        """Base-10 log of each word's share of the tokens with one added to every count."""
        return np.log10((customers + 1) / (self.tokens + self.types + 1))


def pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd"), kind)


def pair_seeds(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return (before ^ (before >> np.uint64(29))) * STEP + word


def block_pairs(codes: np.ndarray, counts: np.ndarray, learned: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of neighbours, as before * (end + 1) + word, and their counts in learned texts.
    Every text starts after an end and closes with one."""
    pairs = text_pairs(np.insert(codes.astype(np.int64), np.cumsum(counts), end), end)
    found = np.unique(pairs)
    taught, seen = np.unique(pairs[np.repeat(learned, counts + 1)], return_counts=True)
    times = np.zeros(len(found), np.int32)
    times[np.searchsorted(found, taught)] = seen
    return found, times


def text_pairs(tokens: np.ndarray, end: int) -> np.ndarray:
    return np.append(end, tokens[:-1]) * (end + 1) + tokens


def encode_blocks(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents as word codes and, in rows of the same table, each block's vocabulary and its pairs of
    neighbours with their counts in training documents. A-Z are lower-cased; a null text has no words."""
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("id", docs.schema[id_column].dataType),
        T.StructField("train", T.BooleanType()), T.StructField("n", T.LongType()), T.StructField("codes", T.BinaryType()),
        T.StructField("word", T.StringType()), T.StructField("code", T.IntegerType()), T.StructField("times", T.LongType()),
        *(T.StructField(name, T.BinaryType()) for name in ("pairs", "pair_times", "keys"))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at, types = 0, {"block": pa.int64(), "id": batch.schema.field(0).type, "train": pa.bool_(), "n": pa.int64(),
                            "codes": pa.binary(), "word": pa.string(), "code": pa.int32(), "times": pa.int64(),
                            "pairs": pa.binary(), "pair_times": pa.binary(), "keys": pa.binary()}

            def rows(size: int, **columns) -> pa.RecordBatch:
                return pa.RecordBatch.from_pydict({
                    name: columns[name] if name in columns else pa.nulls(size, kind) for name, kind in types.items()})

            for texts in small_slices(batch.column(1), BLOCK_BYTES):
                ids, learn = (batch.column(i).slice(at, len(texts)) for i in (0, 2))
                words, n = split_words(texts, lower=True), len(texts)
                learned = learn.to_numpy(zero_copy_only=False).astype(bool)
                times = np.bincount(words.codes, np.repeat(learned, words.counts), len(words.vocabulary)).astype(np.int64)
                data, ends = words.codes.astype("<i4").tobytes(), np.cumsum(words.counts) * 4
                codes = [pa.compress(data[e - 4 * k:e], "zstd", asbytes=True) for e, k in zip(ends.tolist(), words.counts.tolist())]
                yield rows(n, block=np.full(n, block), id=ids, train=learn, n=words.counts, codes=pa.array(codes, pa.binary()))
                size, vocabulary = len(words.vocabulary) + 1, pa.concat_arrays([words.vocabulary, pa.array([END])])
                yield rows(size, block=np.full(size, block), word=vocabulary, code=pa.array(np.arange(size), pa.int32()),
                           times=np.append(times, int(learned.sum())))
                pairs, together = block_pairs(words.codes, words.counts, learned, size - 1)
                yield rows(1, block=[block], n=[len(pairs)], pairs=[pack(np.diff(pairs, prepend=0))],
                           pair_times=[pack(together)], keys=[hash_words(vocabulary).tobytes()])
                block, at = block + 1, at + n

    chosen = docs.select(id_column, text_column, F.coalesce(train, F.lit(False)).alias("train"))
    return written(chosen.mapInArrow(encode, schema), "blocks")


def count_words(blocks: DataFrame) -> DataFrame:
    """Every word with its count in training documents and its code in each block that has it."""
    places = F.collect_list(F.struct("block", "code")).alias("places")
    return written(blocks.where("word is not null").groupBy("word").agg(F.sum("times").alias("times"), places), "words")


def count_pairs(blocks: DataFrame) -> DataFrame:
    """The pairs that repeat in training documents (before, word, times) and, in rows of the same table,
    the counts that each block cannot know alone (block, n, at, totals).

    Each block deals its pairs into cells by their hashes, and a cell's pairs are counted together.
    The number of cells follows the number of blocks; a frequent first word is spread over many cells."""
    cells = np.uint64(CELLS * max(1, blocks.where("pairs is not null").count()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, n, pairs, times, keys in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, times, keys = np.cumsum(unpack(pairs, n, np.int64)), unpack(times, n, np.int32), np.frombuffer(keys, np.uint64)
                before, word = keys[pairs // len(keys)], keys[pairs % len(keys)]
                cell = ((before + word % SPREAD * STEP) % cells).astype(np.int32)
                order = np.argsort(cell, kind="stable")
                found, starts = np.unique(cell[order], return_index=True)
                parts = np.split(order, starts[1:])
                yield pa.RecordBatch.from_pydict({
                    "cell": found, "block": np.full(len(found), block), "n": np.array([len(p) for p in parts], np.int64),
                    "at": [pack(p.astype(np.int32)) for p in parts], "before": [pack(before[p]) for p in parts],
                    "word": [word[p].tobytes() for p in parts], "times": [pack(times[p]) for p in parts]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for cell, *chunk in zip(*(c.to_pylist() for c in batch.columns)):
                if cell != current and held:
                    yield from together(held)
                    held = []
                current = cell
                held.append(chunk)
        if held:
            yield from together(held)

    def together(chunks: list) -> Iterator[pa.RecordBatch]:
        before = np.concatenate([unpack(c[3], c[1], np.uint64) for c in chunks])
        word = np.concatenate([np.frombuffer(c[4], np.uint64) for c in chunks])
        times = np.concatenate([unpack(c[5], c[1], np.int32) for c in chunks]).astype(np.int64)
        seeds = pair_seeds(before, word)
        order = np.argsort(seeds)
        starts = np.flatnonzero(np.diff(seeds[order], prepend=~seeds[order[:1]]))
        sums = np.add.reduceat(times[order], starts)
        totals = np.empty_like(times)
        totals[order] = np.repeat(sums, np.diff(starts, append=len(order)))
        first = order[starts[sums > 1]]
        size, none = len(first), pa.nulls
        yield pa.RecordBatch.from_pydict({
            "before": before[first].view(np.int64), "word": word[first].view(np.int64), "times": totals[first],
            "block": none(size, pa.int64()), "n": none(size, pa.int64()), "at": none(size, pa.binary()), "totals": none(size, pa.binary())})
        end, answers = 0, []
        for block, n, at, *_ in chunks:
            own = slice(end, end + n)
            news, end = np.flatnonzero(totals[own] != times[own]), end + n
            if len(news):
                answers.append((block, len(news), pack(unpack(at, n, np.int32)[news]), pack(totals[own][news])))
        size = len(answers)
        if size:
            yield pa.RecordBatch.from_pydict({
                **{name: none(size, pa.int64()) for name in ("before", "word", "times")}, **dict(zip(("block", "n", "at", "totals"), zip(*answers)))})

    dealt = blocks.where("pairs is not null").select("block", "n", "pairs", "pair_times", "keys").mapInArrow(
        deal, "cell int, block bigint, n bigint, at binary, before binary, word binary, times binary")
    return written(dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        merge, "before bigint, word bigint, times bigint, block bigint, n bigint, at binary, totals binary"), "pairs")


def _discount(once: int, twice: int) -> float:
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5


def fit_word_model(words: DataFrame, pairs: DataFrame, sweeps: int = SWEEPS) -> tuple[WordModel, DataFrame]:
    """Run the Gibbs sweeps over the tables of ``count_words`` and ``count_pairs``. Returns the model, and
    every word with its chance and its pull as a context after each sweep."""
    tokens, types = (int(x or 0) for x in words.agg(F.sum("times"), F.count(F.when(F.expr("times > 0"), 1))).first())
    repeated = pairs.where("times is not null").select("before", "word", "times")
    several, twice = (int(x or 0) for x in repeated.agg(F.sum("times"), F.count(F.when(F.expr("times = 2"), 1))).first())
    model = WordModel(tokens, types, 0.5, _discount(tokens - several, twice), ())
    known = words.select("word", "times").mapInArrow(_with_keys, "key bigint, word string, times bigint")
    for sweep in range(sweeps + 1):
        spare = _spare(repeated, known, model, sweep)
        seated = written(known.join(spare, "key", "left").select(
            *known.columns, *((F.col("times") - F.coalesce(c, F.lit(0))).alias(c) for c in ("customers", "opened"))), "seated")
        if not sweep:
            ones = seated.agg(*(F.count(F.when(F.col("customers") == n, 1)) for n in (1, 2))).first()
            model = replace(model, discount=_discount(*ones))
        found = _letters(seated, model, sweep).toArrow().sort_by("triple")
        triples, customers = (found.column(c).to_numpy() for c in ("triple", "customers"))
        if not len(triples):  # nothing to learn from: spell the end alone
            triples, customers = np.array([-2, -1, 0]), np.array([0, 0, 1])
        spelling = fit_spelling(triples[2:].astype(np.int64), customers[2:], sweep)
        model = replace(model, seatings=(*model.seatings, Seating(
            float(customers[0]), float(customers[1]), _strength(seated, model.pair_discount), spelling)))
        known = _priced(seated, model, sweep)
    return model, known


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(hash_words(batch.column(0)).view(np.int64)), *batch.columns], ["key", "word", "times"])


def _spare(repeated: DataFrame, known: DataFrame, model: WordModel, sweep: int) -> DataFrame:
    """Seat the customers of all pairs. For each word, how many more customers than tables its
    pairs have: as their second word (``customers``) and as their first (``opened``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word, times, *pull = (c.to_numpy() for c in batch.columns)
            tables = 1
            if pull:
                seeds = pair_seeds(before.view(np.uint64), word.view(np.uint64)) + np.uint64(sweep)
                tables = seat(times.astype(float), pull[0].astype(float) * pull[1], model.pair_discount, seeds)
            keys, place = np.unique(np.concatenate([word, before]), return_inverse=True)
            yield pa.RecordBatch.from_pydict({"key": keys, **{
                name: np.bincount(at, times - tables, len(keys)).astype(np.int64)
                for name, at in (("customers", place[:len(word)]), ("opened", place[len(word):]))}})

    if sweep:
        often = known.where("times > 1")
        repeated = repeated.join(often.select(F.col("key").alias("word"), F.col(f"chance{sweep - 1}").alias("chance")), "word").join(
            often.select(F.col("key").alias("before"), F.col(f"pull{sweep - 1}").alias("pull")), "before").select(
            "before", "word", "times", "pull", "chance")
    counted = repeated.mapInArrow(count, "key bigint, customers bigint, opened bigint")
    return counted.groupBy("key").agg(F.sum("customers").alias("customers"), F.sum("opened").alias("opened"))


def _priced(seated: DataFrame, model: WordModel, sweep: int) -> DataFrame:
    """Add each word's chance in the word restaurant, and the pull of its own restaurant towards new tables."""

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.word_chance(batch.column("word"), batch.column("customers").to_numpy().astype(float), sweep)
            pull = model.seatings[sweep].strength + model.pair_discount * batch.column("opened").to_numpy()
            kept = [n for n in batch.schema.names if n not in ("customers", "opened")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(chance, pa.float32()), pa.array(pull, pa.float32())],
                                             [*kept, f"chance{sweep}", f"pull{sweep}"])

    fields = [f for f in seated.schema.fields if f.name not in ("customers", "opened")]
    return seated.mapInArrow(price, T.StructType([*fields, *(T.StructField(f"{n}{sweep}", T.FloatType()) for n in ("chance", "pull"))]))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, by Stirling's series three steps further up."""
    far = x + 3
    return (far - 0.5) * np.log(far) - far + np.log(2 * np.pi) / 2 + 1 / (12 * far) - 1 / (360 * far ** 3) - np.log(x * (x + 1) * (x + 2))


def _strength(seated: DataFrame, discount: float) -> float:
    """The one of ``STRENGTHS`` under which the tables of all contexts are likeliest."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, tables = (c.to_numpy().astype(float) for c in batch.columns)
            logs = [np.sum(log_gamma(x / discount + tables) - log_gamma(np.array(x / discount + 1))
                           - log_gamma(x + times) + log_gamma(np.array(x + 1))) for x in STRENGTHS]
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(logs)), "log": np.array(logs)})

    logs = seated.where("times > 1").select("times", "opened").mapInArrow(weigh, "place bigint, log double")
    found = logs.groupBy("place").agg(F.sum("log").alias("log")).orderBy(F.desc("log"), "place").first()
    return float(STRENGTHS[found["place"]]) if found else STRENGTH


def _letters(seated: DataFrame, model: WordModel, sweep: int) -> DataFrame:
    """Seat all words and count the byte triples that their tables order; triples -2 and -1 count
    the customers and the tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customers = batch.column(1).to_numpy().astype(float)
            tables = model.word_tables(batch.column(0), customers, sweep)
            keys, sizes = byte_triples(batch.column(0))
            triples, place = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "triple": np.append(triples, [-2, -1]).astype(np.int32),
                "customers": np.append(np.bincount(place, np.repeat(tables, sizes)), [customers.sum(), tables.sum()]).astype(np.int64)})

    counted = seated.where("times > 0").select("word", "customers").mapInArrow(count, "triple int, customers bigint")
    return counted.groupBy("triple").agg(F.sum("customers").alias("customers"))


@dataclass
class Block:
    """What a block's documents are scored with, filled from its rows as they come."""

    words: list
    totals: list
    pairs: np.ndarray | None = None
    logs: np.ndarray | None = None
    base: np.ndarray | None = None
    seen: np.ndarray | None = None

    def price_pairs(self, model: WordModel, n: int, pairs: bytes, pair_times: bytes, keys: bytes) -> None:
        keys, width = np.frombuffer(keys, np.uint64), 2 * len(model.seatings)
        followed, values = np.empty(len(keys)), np.empty((len(keys), width), np.float32)
        for codes, numbers, table in self.words:
            at = np.frombuffer(codes, np.int32)
            followed[at], values[at] = np.frombuffer(numbers, np.int64), np.frombuffer(table, np.float32).reshape(-1, width)
        self.pairs, times = np.cumsum(unpack(pairs, n, np.int64)), unpack(pair_times, n, np.int32).astype(float)
        for size, at, totals in self.totals:
            times[unpack(at, size, np.int32)] = unpack(totals, size, np.int64)
        self.words, self.totals, self.logs = [], [], np.empty(n)
        for start in range(0, n, PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            before, word = np.divmod(self.pairs[part], len(keys))
            self.logs[part] = model.pair_log_probability(times[part], pair_seeds(keys[before], keys[word]), before, word, values, followed)
        self.base, self.seen = model.base_log_probability(followed), followed > 0

    def score(self, codes: bytes, n: int) -> tuple[int, float, float]:
        end = len(self.base) - 1
        tokens = np.append(unpack(codes, n, np.int32).astype(np.int64), end)
        return (int(self.seen[tokens].sum()), float(self.base[tokens].sum()),
                float(self.logs[np.searchsorted(self.pairs, text_pairs(tokens, end))].sum()))


def score_blocks(blocks: DataFrame, words: DataFrame, pairs: DataFrame, model: WordModel, known: DataFrame) -> DataFrame:
    """(id, train, n_tokens, n_known, base_score, score) of every document, its end counted as a token."""
    values = [f"{name}{sweep}" for name in ("chance", "pull") for sweep in range(len(model.seatings))]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, places = batch.column(0).to_numpy(), batch.column(1)
            table = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1)
            owner, flat = pc.list_parent_indices(places).to_numpy(), places.flatten()
            block, code = (flat.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(block, kind="stable")
            found, starts = np.unique(block[order], return_index=True)
            parts = np.split(order, starts[1:])
            yield pa.RecordBatch.from_pydict({
                "block": found, "codes": pa.array([code[p].tobytes() for p in parts], pa.binary()),
                "pair_times": pa.array([times[owner[p]].tobytes() for p in parts], pa.binary()),
                "keys": pa.array([table[owner[p]].tobytes() for p in parts], pa.binary())})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, None
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                block, kind, row, train, n, codes, pairs, pair_times, keys = (c[i].as_py() for c in batch.columns)
                if block != current:
                    current, own = block, Block([], [])
                if kind == 0:
                    own.words.append((codes, pair_times, keys))
                elif kind == 1:
                    own.totals.append((n, codes, pair_times))
                elif kind == 2:
                    own.price_pairs(model, n, pairs, pair_times, keys)
                else:
                    rows.append((row, train, n + 1, *own.score(codes, n)))
            if rows:
                kinds = (batch.column(2).type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "train", "n_tokens", "n_known", "base_score", "score"])

    id_type = blocks.schema["id"].dataType
    priced = known.select("word", "times", *values).join(words.select("word", "places"), "word").select("times", "places", *values)
    sent = priced.mapInArrow(send, "block bigint, codes binary, pair_times binary, keys binary").withColumn("kind", F.lit(0))
    counts = pairs.where("block is not null").select("block", "n", F.col("at").alias("codes"), F.col("totals").alias("pair_times"), F.lit(1).alias("kind"))
    own = blocks.where("word is null").select(
        "block", F.when(F.col("pairs").isNull(), 3).otherwise(2).alias("kind"), "id", "train", "n", "codes", "pairs", "pair_times", "keys")
    every = own.unionByName(sent, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    schema = T.StructType([T.StructField("id", id_type), T.StructField("train", T.BooleanType()),
                           *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")),
                           *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])
    return every.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(score, schema)
