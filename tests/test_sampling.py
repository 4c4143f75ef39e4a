"""Balancing, sampling and splitting: exact sizes, repeatability, fallbacks."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from flowsentry.functions.hashing import key, row_identity
from flowsentry.operators import sampling


def ids_frame(spark, class_sizes: dict):
    rows = []
    for label, n in class_sizes.items():
        rows += [(f"f/{label}.csv", i + 2, label) for i in range(n)]
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, label STRING")


def test_fifteen_classes_of_eleven_split_99_33_33(spark):
    df = ids_frame(spark, {f"class{i:02d}": 11 for i in range(15)})
    sizes = Counter(r["split"] for r in sampling.stratified_split(df).collect())
    assert sizes == {"train": 99, "validation": 33, "test": 33}


def test_undersample_gives_m_rows_per_class(spark):
    df = ids_frame(spark, {"BENIGN": 300, "DDoS": 40, "Rare": 7})
    got = Counter(r["label"] for r in sampling.undersample(df).collect())
    assert got == {"BENIGN": 7, "DDoS": 7, "Rare": 7}


def test_choice_does_not_depend_on_partitioning(spark):
    df = ids_frame(spark, {"BENIGN": 300, "DDoS": 40, "Rare": 7})
    a = sorted(map(tuple, sampling.undersample(df.repartition(1)).collect()))
    b = sorted(map(tuple, sampling.undersample(df.repartition(7)).collect()))
    assert a == b
    c = sorted(map(tuple, sampling.undersample(df, seed=7).collect()))
    assert c != a


def test_split_is_complete_disjoint_and_proportional(spark):
    df = ids_frame(spark, {"BENIGN": 500, "DDoS": 120, "PortScan": 61, "Rare": 9})
    out = sampling.stratified_split(df).collect()
    assert len(out) == 690
    assert len({(r["source_file"], r["line_no"]) for r in out}) == 690
    sizes = Counter(r["split"] for r in out)
    assert sizes["test"] == 138 and sizes["validation"] == 138 and sizes["train"] == 414
    per_class = Counter((r["label"], r["split"]) for r in out)
    assert per_class[("BENIGN", "test")] == 100
    assert abs(per_class[("Rare", "test")] - 9 * 0.2) <= 1


def test_single_row_class_falls_back_to_unstratified(spark):
    df = ids_frame(spark, {"BENIGN": 40, "Lonely": 1})
    sizes = Counter(r["split"] for r in sampling.stratified_split(df).collect())
    assert sizes == {"test": 9, "validation": 8, "train": 24}


def test_largest_remainder_quotas_sum_to_side(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2)], "label STRING, n BIGINT")
    quotas = dict(map(tuple, sampling.largest_remainder_quotas(counts, 3, Fraction("0.3")).collect()))
    assert quotas == {"a": 1, "b": 1, "c": 1}


def test_sample_n_is_bounded_and_repeatable(spark):
    df = ids_frame(spark, {"BENIGN": 50, "DDoS": 10})
    a = sampling.sample_n(df, 20).collect()
    assert len(a) == 20
    assert sorted(map(tuple, a)) == sorted(map(tuple, sampling.sample_n(df.repartition(5), 20).collect()))
    assert len(sampling.sample_n(df, 1000).collect()) == 60


def test_unknown_strategy_is_an_error(spark):
    with pytest.raises(ValueError):
        sampling.undersample(ids_frame(spark, {"a": 2, "b": 3}), strategy="smote-ish")


def test_cuts_are_those_of_a_full_sort_and_move_no_rows(spark):
    df = ids_frame(spark, {"BENIGN": 700, "DDoS": 90, "Rare": 10})
    keyed = df.withColumn("_key", key(3, "cut", row_identity("source_file", "line_no")))
    caps = spark.createDataFrame([("BENIGN", 0, 333), ("DDoS", 18, 89), ("Rare", 2, 10)], "label STRING, a BIGINT, b BIGINT")
    cuts = {r["label"]: r for r in sampling.cut_rows(keyed, caps, ["a", "b"], "label", ("source_file", "line_no")).collect()}
    for label, *places in caps.collect():
        order = sorted((r["_key"], r["source_file"], r["line_no"]) for r in keyed.collect() if r["label"] == label)
        for name, place in zip("ab", places):
            found = cuts[label][name]
            assert (found and tuple(found)) == (order[place] if place < len(order) else None)
    plan = sampling.stratified_split(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
