"""Near-duplicate detection: a multi-index Hamming join of MinHash signatures.

1. A text's set of word shingles gives a signature of ``CHUNKS * CHUNK`` b-bit symbols. Texts
   with equal sets are one class from here on.
2. If two signatures differ in fewer than ``2 * CHUNKS`` symbols, some chunk differs in at most one
   (pigeonhole). Each chunk is therefore indexed once for every place where that one error may
   be, without the symbol there. All pairs under the signature distance meet under some key.
3. Every key links its classes to the smallest one, which gives loose groups that hold all
   candidate pairs without listing them.
4. Inside the loose groups the full shingle sets are compared. A large group is dealt into
   blocks, and each pair of blocks is a piece of work of bounded size that returns no more
   links than it has texts. The components of these links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.graph import components
from flowsentry.llm.storage import written
from flowsentry.llm.text import hash_words, segment_sum, small_slices, split_words

CHUNKS = 9
CHUNK = 7
BLOCK_TEXTS = 800
BLOCK_SHINGLES = 1_000_000
PERIOD = np.uint64(0x9E3779B97F4A7C15)
HASH_BITS = 48


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes (48 bits) of all texts end to end, and their number by text.

    Words are compared with A-Z lower-cased. A text of fewer words is one shingle as a whole;
    a text without words has none."""
    words = split_words(texts, lower=True)
    if not len(words.codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashed, owners, n = hash_words(words.vocabulary)[words.codes], words.owners, len(words.codes)
    value, start = np.zeros(n, np.uint64), np.arange(n)
    for i in range(words_each):
        there = np.minimum(start + i, n - 1)
        value = np.where((start + i < n) & (owners[there] == owners), value * PERIOD + hashed[there], value * PERIOD + np.uint64(1))
    first = (np.cumsum(words.counts) - words.counts)[owners]
    whole = (start + words_each <= first + words.counts[owners]) | (start == first)
    keys = np.sort(owners[whole].astype(np.uint64) << np.uint64(HASH_BITS) | _mix(value[whole]) >> np.uint64(64 - HASH_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << HASH_BITS) - 1), np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))


def signatures(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash symbols for each text with shingles."""
    rng = np.random.default_rng(7)
    folded = (_mix(sets) >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    found = np.zeros((len(starts), CHUNKS * CHUNK), np.uint16)
    for i in range(CHUNKS * CHUNK if len(starts) else 0):
        flip, factor = (np.uint32(x) for x in rng.integers(0, 2 ** 32, 2))
        found[:, i] = np.minimum.reduceat((folded ^ flip) * (factor | np.uint32(1)), starts) & np.uint32(0xFFFF)
    return found


def chunk_keys(found: np.ndarray) -> np.ndarray:
    """The index keys of every signature: each chunk, with one symbol at a time left out."""
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK):
            value = np.full(len(found), chunk * CHUNK + out + 1, np.uint64)
            for i in range(CHUNK):
                if i != out:
                    value = value * PERIOD + found[:, chunk * CHUNK + i]
            keys.append(_mix(value))
    return np.stack(keys, axis=1).view(np.int64)


def describe(text: Column, words_each: int) -> Column:
    """Struct of a text's ``n_shingles``, its set's ``digest`` and its ``signature`` (both null without words)."""

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,signature:binary>")
    def features(texts: pa.Array) -> pa.Array:
        sizes, digests, signs = [np.zeros(0, np.int64)], [], []
        for part in small_slices(texts):
            sets, counts = shingle_sets(part, words_each)
            sums = np.stack([segment_sum(_mix(sets + np.uint64(k)).view(np.int64), counts) for k in (0, 1)], axis=1)
            found = iter(signatures(sets, counts))
            digests += [s.tobytes() if n else None for s, n in zip(sums, counts)]
            signs += [next(found).tobytes() if n else None for n in counts]
            sizes.append(counts)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(digests, pa.binary()),
                                           pa.array(signs, pa.binary())], ["n_shingles", "digest", "signature"])

    return features(text)


def _keys(signature: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(found: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(found.to_pylist()), np.uint16).reshape(len(found), CHUNKS * CHUNK)
        flat = chunk_keys(rows)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    return keys(signature)


def _sets(text: Column, words_each: int) -> Column:
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        rows = []
        for part in small_slices(texts):
            found, counts = shingle_sets(part, words_each)
            ends = np.cumsum(counts)
            rows += [found[e - n:e].tobytes() for e, n in zip(ends, counts)]
        return pa.array(rows, pa.binary())

    return sets(text)


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    Texts are linked when ``100 * shared >= percent * all`` of their distinct shingles, and
    ``component_id`` is the smallest id that links reach. A text without words, or a row without
    id, is linked with nothing and kept. Rows that repeat an id are one document."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = written(texts.select("id", describe(F.col("text"), words_each).alias("d")).select("id", "d.*"), "shingles")
    classes = rows.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min(F.struct("id", "n_shingles", "signature")).alias("c")).select("digest", "c.*")
    classes = written(classes, "classes")
    keys = classes.select("id", F.explode(_keys(F.col("signature"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Each signature has many keys, which size estimates do not see: without the hint they may all be broadcast.
    loose = components(keys.join(shared.hint("merge"), "key").select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = _confirmed(texts, classes, written(loose, "groups"), words_each, percent)
    same_id = rows.where("n_shingles > 0 and id is not null").join(classes.select("digest", F.col("id").alias("b")), "digest")
    found = components(links.unionByName(same_id.select(F.col("id").alias("a"), "b")))
    placed = rows.join(found, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return placed.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _confirmed(texts: DataFrame, classes: DataFrame, loose: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links (a, b) that join all classes whose full sets are similar enough."""
    members = loose.join(classes.select("id", "digest", "n_shingles").hint("merge"), "id")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").select(
        "id", "component", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    sets = texts.join(dealt, "id").select("id", "component", "blocks", "block", _sets(F.col("text"), words_each).alias("set"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    work = sets.withColumn("other", other).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "id", "set")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for component, left, right, block, row, found in zip(*(c.to_pylist() for c in batch.columns)):
                if (component, left, right) != key:
                    yield from _links_of(key, held, percent)
                    key, held = (component, left, right), []
                held.append((block, row, np.frombuffer(found, np.uint64)))
        yield from _links_of(key, held, percent)

    grouped = work.repartition("component", "left", "right").sortWithinPartitions("component", "left", "right")
    return grouped.mapInArrow(compare, "a bigint, b bigint")


def _links_of(key: tuple | None, held: list[tuple], percent: int) -> Iterator[pa.RecordBatch]:
    if len(held) > 1:
        across = None if key[1] == key[2] else np.array([h[0] == key[1] for h in held])
        pairs = similar_links([h[2] for h in held], percent, across)
        if pairs:
            ids = [h[1] for h in held]
            yield pa.RecordBatch.from_pydict({"a": pa.array([ids[a] for a, _ in pairs], pa.int64()),
                                              "b": pa.array([ids[b] for _, b in pairs], pa.int64())})


def similar_links(sets: list[np.ndarray], percent: int, across: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join every two similar sets, fewer than there are sets.

    With ``across``, only pairs of one marked and one unmarked set are compared."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owners = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[codes] > 1
    _, codes = np.unique(codes[common], return_inverse=True)
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[common][order]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [at, at + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owners[part], codes[part] - at] = 1
        shared += holds @ holds.T
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    if across is not None:
        near &= across[:, None] != across[None, :]
    links, free = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed], edge = False, np.array([seed])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & free)
            free[edge] = False
            links += [(int(i), seed) for i in edge]
    return links


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id one stays; rows without id all stay. All columns stay."""
    marks = near_duplicates(docs, words_each, percent, id_column, text_column)
    stay = marks.where(F.col("kept") & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id of row")).distinct()
    rows = docs.join(stay, docs[id_column] == stay["id of row"])
    order = Window.partitionBy(id_column).orderBy(F.lit(1))
    unique = rows.withColumn("repeat of row", F.row_number().over(order)).where(F.col("repeat of row") == 1)
    named = [F.col(f"`{c}`") for c in docs.columns]
    return unique.select(*named).unionByName(docs.where(F.col(id_column).isNull()))
