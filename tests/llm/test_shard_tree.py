"""Weighted placement in a tree of shards, on small made-up tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowsentry.llm.shard_tree import Shard, even_tree, number_rows, place, with_new_region, write_shards


def placed(spark, tree: list[Shard], n: int = 20_000) -> dict:
    return {r.id: tuple(r.at) for r in spark.range(n).select("id", place(F.col("id"), tree).alias("at")).collect()}


def test_rows_follow_the_weights(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(1, 2, 3, 2), Shard(1, 2, 4, 0)]
    found = placed(spark, tree)
    assert set(found.values()) == {s[:3] for s in tree[:4]}
    for shard, count in Counter(at[2] for at in found.values()).items():
        assert abs(count / len(found) - tree[shard].weight / 8) < 0.02


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = even_tree(2, 3, 4)
    before, after = placed(spark, tree), placed(spark, with_new_region(tree))
    moved = {i for i in before if before[i] != after[i]}
    assert {after[i] for i in moved} == {(2, 6, 24)}
    assert abs(len(moved) / len(before) - 1 / 25) < 0.01


def test_a_changed_weight_moves_rows_only_through_its_own_subtrees(spark):
    tree = even_tree(2, 2, 2)
    heavier = [s._replace(weight=4.0) if s.shard == 0 else s for s in tree]
    before, after = placed(spark, tree), placed(spark, heavier)
    for i, (region, rack, shard) in before.items():
        if after[i][0] == region == 1:
            assert after[i] == before[i]
        if after[i][:2] == (0, 1) and region == 0:
            assert after[i] == before[i]
        if after[i][:2] == (region, rack) == (0, 0):
            assert after[i][2] in (0, shard)


def test_numbers_have_no_gaps_and_odd_rows_have_a_place(spark, tmp_path):
    rows = [(i % 50 if i % 7 else None, "a", None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, shard string, document string").repartition(5)
    tree = even_tree(1, 2, 2)
    at = docs.select(F.col("shard").alias("own shard"), place(F.col("doc_id"), tree)["shard"].alias("shard"))
    slots: dict = {}
    for row in number_rows(at).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert sum(map(len, slots.values())) == 300
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    write_shards(docs, tree, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select("document.*").collect())) == sorted(map(str, docs.collect()))
    assert number_rows(at.limit(0)).count() == 0
