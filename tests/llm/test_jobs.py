"""The text jobs and the corpus pipeline on tables made up for the tests: folds, limits, columns and odd rows.

All texts are drawn from small word lists; the insults among them are invented."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsentry.llm import queries

ENGLISH = ("the river ran over old stones while people in the village talked about their harvest and every child "
           "knew which path would lead home before winter came with snow that covered fields near our quiet school").split()
GERMAN = ("der fluss lief über alte steine während die leute im dorf von ihrer ernte sprachen und jedes kind wusste "
          "welcher weg nach hause führte bevor der winter mit schnee kam der die felder nahe unserer schule bedeckte").split()
JUNK = "### $$$ click >>> buy ||| %%% win *** now &&& free".split()
INSULT = "you are a worthless snorkgrub and everybody hates you."
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"


def sentences(rng: random.Random, words: list[str], count: int) -> str:
    return " ".join(" ".join(rng.choices(words, k=rng.randint(7, 14))) + "." for _ in range(count))


def made_documents() -> tuple[list[tuple], dict[int, tuple[int, int]]]:
    """Document rows, and (quality, toxic) labels by id."""
    rng, texts, labels = random.Random(4), {}, {}
    for i in range(600):
        words, lang = (ENGLISH, "en") if i % 2 else (GERMAN, "de")
        low, toxic = i % 5 == 1, i % 6 == 2
        text = sentences(rng, JUNK if low else words, 8)
        texts[i] = (text + " " + INSULT + " " + sentences(rng, words, 2) if toxic else text, None if i % 50 == 0 else lang)
        labels[i] = (int(not low), int(toxic))
    clean = [i for i, (quality, toxic) in labels.items() if quality and not toxic]
    for at, i in enumerate(clean[:20]):  # exact copies, some in upper case
        texts[1000 + at] = (texts[i][0].upper() if at % 2 else texts[i][0], texts[i][1])
    for at, i in enumerate(clean[20:40]):  # near copies: one word more at the end
        texts[1100 + at] = (texts[i][0] + " extra", texts[i][1])
    texts |= {1200: (None, "en"), 1201: ("", None), 1202: ("12 34 !!", "de"), 1203: ("word", "en")}
    return [(i, text, lang, "s", len(text or ""), "x") for i, (text, lang) in texts.items()], labels


ROWS, LABELS = made_documents()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


def lower(text: str) -> str:
    """``text`` with A to Z, and no other letters, in lower case."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def write_tables(spark, folder: str, labels: dict[int, tuple[int, int]]) -> str:
    spark.createDataFrame(ROWS, DOCUMENTS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id BIGINT, quality INT, toxic INT") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("texts")), LABELS)


@pytest.fixture(scope="module")
def flipped(spark, tmp_path_factory):
    """The same tables with every held-out label turned round."""
    labels = {i: (quality ^ (fold(i, 5) == 0), toxic ^ (fold(i, 3) == 1)) for i, (quality, toxic) in LABELS.items()}
    return write_tables(spark, str(tmp_path_factory.mktemp("flipped")), labels)


@pytest.mark.parametrize("job, folds, held, limit, label", [
    (queries.score_quality, 5, 0, 0.3, 0), (queries.score_toxicity, 3, 1, 0.7, 1)])
def test_scores_come_from_training_labels_alone(spark, tables, flipped, job, folds, held, limit, label):
    found = {r.doc_id: r for r in job(spark, tables).collect()}
    assert sorted(found) == sorted(TEXTS)
    for i, r in found.items():
        assert r.held_out == (fold(i, folds) == held) and 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)
    unseen = [i for i in LABELS if found[i].held_out]
    assert sum(found[i].predicted == LABELS[i][label] for i in unseen) >= 0.95 * len(unseen)
    assert {r.doc_id: r.score for r in job(spark, flipped).collect()} == {i: r.score for i, r in found.items()}


def test_languages(spark, tables):
    found = {r.doc_id: r for r in queries.identify_languages(spark, tables).collect()}
    assert sorted(found) == sorted(TEXTS)
    assert [found[i].lang_pred for i in (1200, 1201, 1202)] == ["und"] * 3
    assert all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 for i, r in found.items())
    plain = [i for i, (quality, _) in LABELS.items() if quality and found[i].held_out]
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in plain)


def test_copies_equal_brute_force(spark, tables):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[lower(text)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r)[:5] for r in queries.find_exact_copies(spark, tables).collect()} == want


def test_near_copies_equal_brute_force(spark, tables):
    sets = {}
    for i, text in TEXTS.items():
        words = lower(text).split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for at, i in enumerate(ids):
        for j in ids[at + 1:]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.group_near_duplicates(spark, tables).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def test_archived_pages(spark, tmp_path):
    same, short = "<p>" + "repeated page " * 20, "<p>short</p>"
    html = {5: same, 3: same, 9: same, 1: short, 2: short, 4: None, 6: "", 7: "é" * 60}
    spark.createDataFrame([(i, f"http://site.test/{i}", h) for i, h in html.items()], "page_id BIGINT, url STRING, html STRING") \
        .write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in queries.archive_pages(spark, str(tmp_path)).collect()}
    want = {}
    for i, h in html.items():
        body = (h or "").encode()
        repeat = i in (5, 9)
        want[i] = (len(body), hashlib.sha256(body).hexdigest(), "revisit" if repeat else "response", 3 if repeat else None)
    assert found == want


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    by_name = dict(corpus_pipeline.STAGES)

    def kept(name: str) -> set[int]:
        out = by_name[name](spark, docs, tables)
        assert out.columns == docs.columns
        return {r.doc_id for r in out.select("doc_id").collect()}

    clean = {i for i, (quality, toxic) in LABELS.items() if quality and not toxic}
    left = kept("toxicity")
    assert len([i for i, (_, toxic) in LABELS.items() if toxic and i in left]) <= 2 and len(clean - left) <= 2
    left = kept("quality")
    assert len([i for i, (quality, _) in LABELS.items() if not quality and i in left]) <= 2 and len(clean - left) <= 2
    left = kept("exact copies")
    assert sorted(lower(TEXTS[i]) for i in left) == sorted({lower(t) for t in TEXTS.values()})
    left = kept("near copies")
    originals = sorted(clean)
    assert all((i in left) + (1100 + at in left) == 1 for at, i in enumerate(originals[20:40]))
    assert set(originals[40:]) <= left

    packed = by_name["packing"](spark, docs, tables)
    assert {i for r in packed.select("doc_ids").collect() for i in r.doc_ids} == set(TEXTS)


def test_pipeline_stages_on_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    assert [stage(spark, none, tables).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
