"""Place documents in a tree of regions, racks and shards by weighted hash draws.

On every level each child draws a number from the row's id, scaled by the child's weight, and
the row goes down to the lowest draw. A child's draws depend on nothing but the id and the
child, so a changed weight moves rows only into or out of the subtrees that hold it.
Capacity that arrives as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.storage import written

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A shard and where it stands. Racks and shards have numbers of their own in the whole tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` regions of ``racks`` racks of ``shards`` shards, all of one weight."""
    return [Shard(i // (racks * shards), i // shards, i) for i in range(regions * racks * shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree and one more shard in a new region."""
    return [*tree, Shard(*(max(column) + 1 for column in list(zip(*tree))[:3]), weight)]


def place(key: Column, tree: list[Shard]) -> Column:
    """Struct of the region, rack and shard of a row with this key. Shards without weight take
    nothing. Rows whose key is null share one shard."""
    children: dict = {level: defaultdict(lambda: defaultdict(float)) for level in LEVELS}
    for shard in tree:
        if shard.weight > 0:
            for level, parent, child in zip(LEVELS, (0, shard.region, shard.rack), shard[:3]):
                children[level][parent][child] += shard.weight
    found, parent = [], F.lit(0)
    for level in LEVELS:
        parent = _draw(key, level, F.element_at(_literal(children[level]), parent))
        found.append(parent.alias(level))
    return F.struct(*found)


def _literal(children: dict) -> Column:
    return F.create_map(*[x for parent, weights in sorted(children.items()) for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(c).alias("child"), F.lit(float(w)).alias("weight")) for c, w in sorted(weights.items())]))])


def _draw(key: Column, level: str, children: Column) -> Column:
    def draw(child: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["child"]), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.ln(chance) / child["weight"]).alias("draw"), child["child"].alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def number_rows(placed: DataFrame, shard_column: str = "shard", out: str = "slot") -> DataFrame:
    """Add each row's number in its shard, from 0 without gaps.

    Every task numbers its own rows of each shard; the tasks' totals, summed up in order, tell
    where its numbers begin. Rows are written once and not shuffled, however large a shard is."""
    shard = placed.columns.index(shard_column)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            shards, slots = batch.column(shard).to_numpy(zero_copy_only=False), np.zeros(len(batch), np.int64)
            for value in np.unique(shards):
                places = np.flatnonzero(shards == value)
                slots[places] = seen[value] + np.arange(len(places))
                seen[value] += len(places)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(slots)],
                                             [*batch.schema.names, "task of row", out])

    schema = placed.withColumns({"task of row": F.lit(0), out: F.lit(0).cast("bigint")}).schema
    rows = written(placed.mapInArrow(number, schema), "placed")
    before = Window.partitionBy(shard_column).orderBy("task of row").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(shard_column, "task of row").agg(F.count("*").alias("rows of task"))
    begins = totals.select(shard_column, "task of row", F.coalesce(F.sum("rows of task").over(before), F.lit(0)).alias("begin of task"))
    joined = rows.join(begins, [shard_column, "task of row"])
    return joined.select(*[(F.col(out) + F.col("begin of task")).alias(out) if c == out else F.col(f"`{c}`")
                           for c in rows.columns if c != "task of row"])


def write_shards(docs: DataFrame, tree: list[Shard], folder: str, id_column: str = "doc_id") -> None:
    """Write every row, whole in the column ``document``, to the folder of its region, rack and
    shard. ``folder`` must not exist yet."""
    rows = docs.select(F.struct("*").alias("document"), place(F.col(id_column), tree).alias("place"))
    rows.select("document", "place.*").write.partitionBy(*LEVELS).parquet(folder)
