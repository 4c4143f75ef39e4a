"""Text operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import exact_dedup, graph, language, near_dedup, packing, pieces, quality_rules, quality_trees
from flowsentry.llm import toxicity, warc, word_model
from flowsentry.llm.samples import labelled_sample
from flowsentry.llm.storage import local_file, tokenizer_file

DOCS = "doc_id bigint, text string, kept string, score string, digest string"
PLAIN = "The river rose over the old bridge, and nobody in the village slept that night."
ODD = [None, "", " ", "\n\n", "a", "A", "a b", "x  y", " lead and trail ", "▁mark ▁▁ed", "naïve café, 漢字。", "1,000.50 it's...!!",
       "<|endoftext|> in, a.text", "tab\tand\x0bline\r\n", "é̸ é ﬁ", "w" * 5000, PLAIN * 2000]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows and a null id; the extra columns share names with results."""
    rows = [(i, t, "k", "s", "d") for i, t in enumerate(ODD)] + [(3, ODD[3], "k", "s", "d"), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_gives_every_token_once(odd, empty):
    from tokenizers import Tokenizer

    path, length = tokenizer_file("word_bpe_49k.json"), 64
    packed = packing.sequences(packing.cut(packing.tokenize(odd, path, end_id=2), length), length)
    stream, ids_of = {}, Tokenizer.from_file(path)
    found = {r.sequence_id: r for r in packing.with_id_arrays(packed).collect()}
    assert sorted(found) == list(range(len(found)))
    assert all(len(found[i].ids) == length for i in range(len(found) - 1))
    for row in found.values():
        assert sum(p.length for p in row.pieces) == len(row.ids)
        for piece in row.pieces:
            stream.setdefault(piece.doc_id, []).append((piece.start, row.ids[piece.offset:piece.offset + piece.length]))
    for doc_id, text in enumerate(ODD):
        want = ids_of.encode(text or "", add_special_tokens=False).ids + [2]
        parts = [part for _, part in sorted(stream[doc_id])]
        assert sum(parts, []) == (want if doc_id != 3 else want * 2)
    checks = [(r.sequence_id, r.offset, r.ids_crc32) for r in packing.pieces(packed).collect()]
    want = [(i, p.offset, zlib.crc32(np.array(row.ids[p.offset:p.offset + p.length], "<u4").tobytes()))
            for i, row in found.items() for p in row.pieces]
    assert sorted(checks) == sorted(want)
    assert packing.pieces(packing.sequences(packing.cut(packing.tokenize(empty, path, 2), length), length)).count() == 0


def test_word_table_is_emptied_when_full(monkeypatch):
    from flowsentry.llm import word_tokens

    definition, texts = open(tokenizer_file("word_bpe_49k.json")).read(), pa.array([f"word{i} again {PLAIN}" for i in range(50)])
    want, counts = word_tokens.WordTokenizer(definition).encode(texts)
    monkeypatch.setattr(word_tokens, "TABLE_BYTES", 10)
    tokenizer = word_tokens.WordTokenizer(definition)
    assert np.concatenate([tokenizer.encode(texts.slice(i, 5))[0] for i in range(0, 50, 5)]).tolist() == want.tolist()
    assert len(counts) == 50 and len(tokenizer.words) < 40


def test_encoding_equals_the_library(odd):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    found = pieces.encode(odd, path).select("doc_id", "ids", pieces.decode(F.col("ids"), path).alias("back")).collect()
    assert len(found) == len(ODD) + 2
    for row in found:
        want = processor.encode("no id" if row.doc_id is None else ODD[row.doc_id] or "")
        assert row.ids == want and row.back == processor.decode(want)


@pytest.mark.parametrize("table_bytes", [1, 700, 1 << 20])
def test_exact_copies_with_and_without_spilling(spark, odd, table_bytes):
    marks = exact_dedup.mark_copies(odd, table_bytes=table_bytes).collect()
    groups: dict = {}
    for row in odd.collect():
        groups.setdefault((row.text or "").encode().lower(), []).append(row.doc_id)
    want = sorted((str(i), str(max(ids, key=lambda x: -1 if x is None else x)), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in marks) == want


def test_dropping_copies_keeps_one_whole_row_each(odd, empty):
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    texts = [(r.text or "").encode().lower() for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").encode().lower() for t in [*ODD, "no id"]})
    assert exact_dedup.drop_copies(empty).count() == 0


def edited(words: list[str], edits: int, seed: int) -> str:
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), edits):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 15)  # so that the groups are dealt into blocks
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(120)] for _ in range(4)]
    texts = [edited(b, seed % 7, 100 * n + seed) for n, b in enumerate(bases) for seed in range(25)]
    texts += [texts[0], texts[0].upper(), None, "", "one two", "One Two", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    low = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in low]
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
        if root == before:
            break
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words_each=3, percent=85).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_keys_and_links_are_never_broadcast(spark, monkeypatch):
    plans, write = [], near_dedup.written

    def record(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(graph, "written", record)
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}") for i in range(8)], "doc_id bigint, text string")
    assert near_dedup.near_duplicates(docs).where("kept").count() == 4
    joins = [plan for plan in plans if "Join" in plan and "digest" not in plan]
    assert plans[0] in joins and len(joins) >= 3 and not any("Broadcast" in plan for plan in joins)


def test_near_duplicates_of_odd_rows(odd, empty):
    kept = near_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(range(len(ODD))) - set(ids) == {5} and None in ids
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_signature_index_meets_every_pair_under_its_distance():
    rng = np.random.default_rng(0)
    size = near_dedup.CHUNKS * near_dedup.CHUNK
    left = rng.integers(0, 1 << 16, (200, size)).astype(np.uint16)
    right = left.copy()
    for row in right:
        row[rng.choice(size, 2 * near_dedup.CHUNKS - 1, replace=False)] ^= 1
    assert (near_dedup.chunk_keys(left) == near_dedup.chunk_keys(right)).any(axis=1).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


@pytest.mark.parametrize("split", [37, 1000, 1 << 25])
def test_archives_give_every_page_back(spark, tmp_path, split):
    html = ["<p>" + "x" * 200, None, "short", "short", "<p>" + "x" * 200, "\x1f\x8b\x08 é" * 50, "<p>" + "x" * 200]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} ü\n", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string").repartition(2)
    files = warc.write_archives(warc.with_revisits(pages, "page_id", "html"), str(tmp_path))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path), files, split).collect()}
    assert [found[i].refers_to for i in range(7)] == [None, None, None, None, 0, None, 0]
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert found[i].payload_bytes == len(payload) and found[i].payload_digest == hashlib.sha256(payload).hexdigest()
        assert found[i].payload == (None if found[i].refers_to == 0 else payload)


def made_up_corpus(n: int = 600) -> tuple[list[str], np.ndarray]:
    """Sentences of common words; every third text holds an insult made up for the test."""
    rng = random.Random(3)
    words = "the a river bridge night village slept over rose old and nobody light stone walked home".split()
    texts = []
    for i in range(n):
        said = [" ".join(rng.choices(words, k=8)).capitalize() + "." for _ in range(6)]
        if i % 3 == 0:
            said[rng.randrange(6)] = f"You are a {rng.choice(['grubwit', 'grubwits', 'snarfle'])} and {rng.choice(words)}."
        texts.append(" ".join(said))
    return texts, np.array([int(i % 3 == 0) for i in range(n)])


def test_toxicity_finds_the_offending_sentence(odd, empty):
    texts, labels = made_up_corpus()
    model = toxicity.fit_toxic_words(pa.array(texts[:450]), labels[:450])
    held = odd.sparkSession.createDataFrame(list(zip(texts[450:], labels[450:].tolist())), "text string, label int")
    for row in held.select("label", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        assert (row.t.score >= 0.7) == bool(row.label)
        assert len(row.t.offending) == row.label and all("a grubwit" in s.sentence or "snarfle" in s.sentence for s in row.t.offending)
    scores = [r[0] for r in odd.select(toxicity.toxicity(F.col("text"), model)["score"]).collect()]
    assert all(0 <= s < 0.7 for s in scores)
    assert empty.select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_quality_models_tell_junk_from_prose(odd):
    texts, _ = made_up_corpus()
    labels = np.array([i % 2 for i in range(len(texts))])
    texts = [t if y else " | ".join(t.upper().split()) for t, y in zip(texts, labels)]
    trees = quality_trees.fit_trees(quality_trees.document_statistics(pa.array(texts[:400])), labels[:400].astype(float))
    grams = quality_rules.fit_ngram_model(pa.array(texts[:400]), labels[:400].astype(float))
    held = odd.sparkSession.createDataFrame(list(zip(texts[400:], labels[400:].tolist())), "text string, label int")
    judged = held.select("label", quality_trees.quality_score(F.col("text"), trees).alias("score"),
                         quality_rules.judge(F.col("text"), grams, least_words=10, most_repeated_percent=100).alias("rules")).collect()
    assert all((r.score >= 0.5) == bool(r.label) == r.rules.kept for r in judged)
    rows = odd.select("text", quality_trees.quality_score(F.col("text"), trees).alias("score"),
                      quality_rules.judge(F.col("text"), grams).alias("rules")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.rules.base_failed and not r.rules.kept for r in rows)


def test_text_counts_by_hand():
    texts = pa.array(["a b c a b c\n\na b\na b\n", None, "#x <y>", "a b c d"])
    counts = quality_rules.text_counts(texts, quality_rules.split_words(texts))
    assert [c.tolist() for c in counts] == [[10, 0, 2, 4], [10, 0, 5, 4], [0, 0, 3, 0], [1, 0, 0, 0], [8, 0, 0, 0]]


def test_language_sums_all_segmentations():
    """Also with the longest pieces, in long words, and beside words of other lengths."""
    vocabulary = local_file(tokenizer_file("piece_bpe_32k.model"))
    processor = language.load_model(vocabulary)
    pieces = {processor.id_to_piece(i).lower() for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))}
    longest = max((piece.strip("▁") for piece in pieces if piece.strip("▁").isalpha()), key=len)
    words = ["there", longest, (longest + "andthenanother") * 3, "naïve" * 12, "w" * 700]
    assert len(longest) >= 12 and len(words[2]) > 60
    hashes = language.piece_table(vocabulary)[0]
    chance = np.random.default_rng(0).random((len(hashes) + 1, 2)) / 1000
    row_of = {piece: int(np.searchsorted(hashes, np.uint64(language._hash(piece)))) for piece in pieces}

    def plain(word: str, column: int) -> float:
        """Exact sums as fractions of whole numbers, which cannot underflow."""
        sums = [Fraction(1)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * Fraction(chance[row_of.get(word[start:end], len(hashes)), column])
                            for start in range(max(0, end - 20), end) if word[start:end] in row_of or end - start == 1))
        return math.log(sums[-1].numerator) - math.log(sums[-1].denominator)

    logs = language.PieceModel(("a", "b"), chance).word_logs(pa.array(words), vocabulary)
    for word, found in zip(words, logs):
        assert found.tolist() == pytest.approx([plain("▁" + word, column) for column in (0, 1)], rel=1e-9)


def test_long_words_are_learned_like_short_ones(monkeypatch):
    vocabulary = local_file(tokenizer_file("piece_bpe_32k.model"))
    texts = pa.array(["the longest night of the year", "internationalization and counterrevolutionaries", PLAIN])
    plain = language.fit_pieces(texts, ["en"] * 3, vocabulary)
    monkeypatch.setattr(language, "LONG_WORD", 2)
    assert np.allclose(language.fit_pieces(texts, ["en"] * 3, vocabulary).chance, plain.chance, rtol=1e-9)


def test_without_languages_nothing_is_guessed(odd):
    vocabulary = local_file(tokenizer_file("piece_bpe_32k.model"))
    model = language.fit_pieces(pa.array([], pa.string()), [], vocabulary)
    found = odd.select(language.identify(F.col("text"), model, vocabulary).alias("found")).select("found.*").collect()
    assert {tuple(row) for row in found} == {("und", 0.0)} and len(found) == len(ODD) + 2


def test_rare_labels_are_drawn_too(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'text' as text", "if(id = 77, 'rare', if(id % 2 = 0, 'a', 'b')) as lang")
    drawn = labelled_sample(docs, docs, "lang", 20, each=True)
    assert Counter(drawn.column("label").to_pylist()) == {"a": 20, "b": 20, "rare": 1}
    assert labelled_sample(docs, docs.limit(0), "lang", 20, each=True).num_rows == 0


def test_languages_are_told_apart(odd):
    texts = {"en": "the night was long and the river rose over the bridge", "de": "die Nacht war lang und der Fluss stieg über die Brücke"}
    vocabulary = local_file(tokenizer_file("piece_bpe_32k.model"))
    model = language.fit_pieces(pa.array(list(texts.values())), list(texts), vocabulary)
    rows = odd.sparkSession.createDataFrame([("the bridge was long",), ("der Fluss war lang",), ("123 !",), (None,)], "text string")
    found = rows.select(language.identify(F.col("text"), model, vocabulary)["language"]).collect()
    assert [r[0] for r in found] == ["en", "de", "und", "und"]
    assert odd.select(language.identify(F.col("text"), model, vocabulary)).count() == len(ODD) + 2


def scored_by_word_model(docs, train):
    blocks = word_model.encode_blocks(docs, train)
    words, pairs = word_model.count_words(blocks), word_model.count_pairs(blocks)
    model, known = word_model.fit_word_model(words, pairs)
    return model, known, pairs, word_model.score_blocks(blocks, words, pairs, model, known)


def test_word_model_counts_and_prefers_known_text(odd, empty):
    texts, _ = made_up_corpus(200)
    docs = odd.sparkSession.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "zzyzx qwxk vbnm")], "doc_id bigint, text string")
    model, _, _, scored = scored_by_word_model(docs.repartition(3), F.col("doc_id") % 4 != 0)
    found = {r.id: r for r in scored.collect()}
    learned = [t.lower().split() + [""] for i, t in enumerate(texts) if i % 4] + [["zzyzx", "qwxk", "vbnm", ""]]
    assert model.tokens == sum(map(len, learned)) and model.types == len({w for ws in learned for w in ws})
    assert found[900].n_tokens == 1 and found[900].train is False and found[0].n_known <= found[0].n_tokens
    assert found[4].score / found[4].n_tokens > found[901].score / found[901].n_tokens
    assert scored_by_word_model(empty, F.lit(True))[3].count() == 0


def test_word_model_knows_the_order_of_words(spark):
    """Pairs are counted over all blocks, and a text scores higher than the same words shuffled."""
    texts, _ = made_up_corpus(200)
    texts = [t.lower() for t in texts] + [PLAIN] * 20
    shuffled = " ".join(sorted(PLAIN.split()))
    docs = spark.createDataFrame([*enumerate(texts), (900, PLAIN), (901, shuffled)], "doc_id bigint, text string")
    model, known, pairs, scored = scored_by_word_model(docs.repartition(3), F.col("doc_id") < 900)
    found = {r.id: r for r in scored.where("id >= 900").collect()}
    assert found[900].base_score == pytest.approx(found[901].base_score) and found[900].score > found[901].score + 5
    lists = [["", *t.lower().split(), ""] for t in texts]
    counts = Counter(pair for ws in lists for pair in zip(ws, ws[1:]))
    key = {r.word: r.key for r in known.select("word", "key").collect()}
    assert {(r.before, r.word): r.times for r in pairs.where("times is not null").collect()} == {
        (key[u], key[w]): n for (u, w), n in counts.items() if n > 1}
    rows = known.where("times > 0").agg(F.sum("chance3")).first()
    assert 0.5 < rows[0] <= 1.001


def test_seats_follow_the_restaurant_process():
    """Mean number of tables for one dish, against customers seated one at a time."""
    rng, customers, pull, discount, runs = np.random.default_rng(0), 60, 2.0, 0.6, 4000
    found = word_model.seat(np.full(runs, float(customers)), np.full(runs, pull), discount,
                            rng.integers(0, 2 ** 63, runs).astype(np.uint64))
    tables = np.ones(runs)
    for i in range(1, customers):
        tables += rng.random(runs) < pull / (i - discount * tables + pull)
    assert found.mean() == pytest.approx(tables.mean(), rel=0.04)
