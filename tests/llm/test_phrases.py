"""Collocations against a plain count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowsentry.llm import phrases
from flowsentry.llm.phrases import top_phrases

WORDS = [f"w{i}" for i in range(40)] + ["A", "a", "x\x0cy", "naïve", "漢字"]
SCHEMA = "lang string, text string, rank string, score string, phrase string"


def made_up_texts(n: int, seed: int) -> list[tuple]:
    """Skewed words, fixed expressions, odd texts and repeated rows."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = [WORDS[min(int(draw.expovariate(0.12)), len(WORDS) - 1)] for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["New York City", "ad hoc", "once upon a time there", "w1 w1 w1"]))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for w in words)
        rows.append((draw.choice(["en", "en", "en", "de", None]), text, "1", "2", "3"))
    return rows + rows[:5] + [("en", None, None, None, None), ("fr", "", "", "", ""), ("es", " ,. \n", None, None, None)]


def plain_top(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict = {}
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], start=1)]
    return found


@pytest.mark.parametrize("top", [3, 25, 10_000])
def test_phrases_equal_a_plain_count(spark, top):
    rows = made_up_texts(400, seed=top)
    found = top_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=8, top=top)
    want = plain_top(rows, least=8, top=top)
    assert len(want) > 5
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_text_gives_no_phrases(spark):
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_phrases(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).count() == 0


def test_counts_come_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_PHRASES", 100)
    words = pa.array([f"w{i}" for i in range(1000)])
    part = phrases.Slice("en", words, np.tile(np.arange(1000, dtype="<i4"), 3))
    found = list(part.counts(np.arange(2999), 2))
    assert max(len(batch) for batch in found) == 100
    counted = {row["phrase"]: row["f"] for batch in found for row in batch.to_pylist()}
    assert counted == {f"w{i} w{(i + 1) % 1000}": 3 - (i == 999) for i in range(1000)}


def test_tasks_hold_one_slice_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    counted = spark.range(0, 10, 1, 1).mapInArrow(sizes, "n bigint")
    assert [r["n"] for r in phrases._written_from_slices(counted, "sizes").collect()] == [1] * 10
