"""Repeatable balancing, sampling and splitting.

Every choice ranks rows by a hash key of (seed, step salt, row identity), so
the result depends only on the seed and the rows, not on partitioning, and
every row of a class is equally likely to be chosen.  Ranks within a class
use the skew-safe bucketed rank of ``operators.ranking``: the benign class
may hold most rows, and it is still ranked by many tasks.

Per-class counts and quotas are small tables with one row per class; only
their totals reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.hashing import KEY_BITS, key, row_identity
from flowsentry.operators.ranking import random_key_rank
from flowsentry.schema import DEFAULT_SEED, ID_COLUMNS, LABEL
from flowsentry.session import materialize


def class_counts(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """(label, n): rows per class, written once because several jobs read it."""
    return materialize(df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")))


def _keyed(df: DataFrame, seed: int, salt: str, id_cols: tuple[str, ...]) -> DataFrame:
    return df.withColumn("_key", key(seed, salt, row_identity(*id_cols)))


def undersample(df: DataFrame, seed: int = DEFAULT_SEED, strategy: str = "undersample",
                label_col: str = LABEL, id_cols: tuple[str, ...] = ID_COLUMNS,
                counts: DataFrame | None = None) -> DataFrame:
    """Exactly m rows of every class, m = the smallest class's size, chosen
    without replacement.  One class, or strategy 'none', returns all rows."""
    return undersample_counted(df, seed, strategy, label_col, id_cols, counts)[0]


def undersample_counted(df: DataFrame, seed: int = DEFAULT_SEED, strategy: str = "undersample",
                        label_col: str = LABEL, id_cols: tuple[str, ...] = ID_COLUMNS,
                        counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``undersample`` and the per-class counts of its result (known without a job)."""
    if strategy not in ("undersample", "none"):
        raise ValueError(f"unknown balance strategy {strategy!r}")
    counts = counts if counts is not None else class_counts(df, label_col)
    classes, m = counts.agg(F.count("n"), F.min("n")).head()
    if strategy == "none" or classes <= 1:
        return df, counts
    keyed = _keyed(df, seed, "undersample", id_cols).withColumn("_cap", F.lit(m))
    ranked = random_key_rank(keyed, [label_col], "_key", list(id_cols), out="_rank", limit_col="_cap")
    return ranked.filter(F.col("_rank") < m).drop("_key", "_rank", "_cap"), counts.withColumn("n", F.lit(m))


def sample_n(df: DataFrame, n: int = 5000, seed: int = DEFAULT_SEED,
             id_cols: tuple[str, ...] = ID_COLUMNS, salt: str = "sample") -> DataFrame:
    """min(n, rows) rows without replacement: the n smallest hash keys (a
    bounded top-n, merged from per-task top-n lists)."""
    keyed = _keyed(df, seed, salt, id_cols)
    return keyed.orderBy("_key", *id_cols).limit(n).drop("_key")


def largest_remainder_quotas(counts: DataFrame, side: int, share: Fraction, label_col: str = LABEL) -> DataFrame:
    """(label, quota): floor(n x share) rows per class, plus one for the classes with the
    largest remainders until the quotas sum to ``side`` (ties by class)."""
    shares = counts.select(label_col, F.expr(f"n * {share.numerator} div {share.denominator}").alias("base"),
                           F.expr(f"n * {share.numerator} % {share.denominator}").alias("rest"))
    extra = F.lit(side) - F.sum("base").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("rest").desc(), label_col))
    return shares.select(label_col, (F.col("base") + (place <= extra).cast("int")).alias("quota"))


def _plan_cut(counts: DataFrame, share: str, label_col: str) -> tuple[int, DataFrame | None]:
    """The side's size and, where classes can keep their proportions, its quota per class."""
    total, classes, least = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.min("n")).head()
    side = math.ceil(Fraction(share) * total)
    stratified = classes > 0 and least >= 2 and side >= classes and total - side >= classes
    return side, largest_remainder_quotas(counts, side, Fraction(share), label_col) if stratified else None


def cut_rows(keyed: DataFrame, caps: DataFrame, names: list[str], group_col: str, id_cols: tuple[str, ...]) -> DataFrame:
    """(group, one column for each name): the first row past each cap, in random order, as (key, ids).

    ``caps`` has a number of rows under each name; a cap beyond the group gives null. Rows are counted
    by group and key range, which tells the range that holds each cut. Only rows of those ranges, one in
    65,536, are sorted, so the table itself is never shuffled."""
    width = 2 ** (KEY_BITS - 16)
    ranged = keyed.withColumn("_range", F.floor(F.col("_key") / width).cast("bigint"))
    counts = ranged.groupBy(group_col, "_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(group_col).orderBy("_range"))
    wanted = caps.select(group_col, F.inline(F.array(*[F.struct(F.lit(n).alias("_name"), F.col(n).alias("_cap")) for n in names])))
    place = F.col("_cap") - F.col("_upto") + F.col("_n")
    found = materialize(counts.withColumn("_upto", upto).join(wanted, group_col).withColumn("_place", place)
                        .where((F.col("_place") >= 0) & (F.col("_place") < F.col("_n"))).select(group_col, "_range", "_name", "_place"))
    order = Window.partitionBy(group_col, "_name").orderBy("_key", *id_cols)
    rows = ranged.join(found, [group_col, "_range"]).select(group_col, "_name", "_place", "_key", *id_cols)
    cuts = rows.withColumn("_row", F.row_number().over(order) - 1).where("_row = _place").groupBy(group_col).agg(*[
        F.max(F.when(F.col("_name") == n, F.struct("_key", *id_cols))).alias(n) for n in names])
    return materialize(caps.select(group_col).join(cuts, group_col, "left"))


def _before(cut: str, id_cols: tuple[str, ...]) -> Column:
    return F.col(cut).isNull() | (F.struct("_key", *id_cols) < F.col(cut))


def stratified_split(df: DataFrame, seed: int = DEFAULT_SEED, test_share: str = "0.20",
                     validation_share: str = "0.25", label_col: str = LABEL,
                     id_cols: tuple[str, ...] = ID_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Adds ``split``: test gets ceil(test_share N) rows, validation
    ceil(validation_share R) of the rest R, train the remainder; classes keep
    their proportions by largest remainder.  A cut falls back to an
    unstratified one when a class has fewer than 2 rows or a side would
    hold fewer rows than there are classes.

    Each class is cut at two keys of its random order (``cut_rows``): rows before the
    first form the test side, those before the second the validation side. So every row
    finds its side where it lies."""
    columns = df.columns
    counts = counts if counts is not None else class_counts(df, label_col)
    test_side, test_quotas = _plan_cut(counts, test_share, label_col)
    if test_quotas is not None:
        left = materialize(counts.join(test_quotas, label_col).select(label_col, (F.col("n") - F.col("quota")).alias("n"), "quota"))
        side, quotas = _plan_cut(left, validation_share, label_col)
        if quotas is not None:
            caps = left.join(quotas.withColumnRenamed("quota", "_more"), label_col).select(
                label_col, F.col("quota").alias("_test"), (F.col("quota") + F.col("_more")).alias("_validation"))
            keyed = _keyed(df, seed, "split", id_cols)
            cuts = cut_rows(keyed, caps, ["_test", "_validation"], label_col, id_cols)
            split = (F.when(_before("_test", id_cols), "test")
                     .when(_before("_validation", id_cols), "validation").otherwise("train"))
            return keyed.join(cuts, label_col).select(*columns, split.alias("split"))
    test, rest = _cut(df, seed, "split", test_side, test_quotas, label_col, id_cols)
    side, quotas = _plan_cut(class_counts(rest, label_col), validation_share, label_col)
    validation, train = _cut(rest, seed, "split_validation", side, quotas, label_col, id_cols)
    return (test.withColumn("split", F.lit("test")).unionByName(validation.withColumn("split", F.lit("validation")))
            .unionByName(train.withColumn("split", F.lit("train"))))


def _cut(df: DataFrame, seed: int, salt: str, side: int, quotas: DataFrame | None, label_col: str,
         id_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``side`` random rows, by class where there are quotas, and the rest."""
    keyed, group = _keyed(df, seed, salt, id_cols), label_col
    if quotas is None:
        keyed, group = keyed.withColumn("_all", F.lit(0)), "_all"
        quotas = df.sparkSession.createDataFrame([(0, side)], "_all INT, quota BIGINT")
    joined = keyed.join(cut_rows(keyed, quotas, ["quota"], group, id_cols), group)
    inside = _before("quota", id_cols)
    return joined.filter(inside).select(*df.columns), joined.filter(~inside).select(*df.columns)


SPLIT_NAMES = ("train", "validation", "test")


def split_sizes(spark, split: DataFrame) -> DataFrame:
    """(split, row_count) for every split name, zero when a split is empty."""
    zeros = spark.createDataFrame([(n, 0) for n in SPLIT_NAMES], "split STRING, n BIGINT")
    counted = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return counted.unionByName(zeros).groupBy("split").agg(F.sum("n").cast("bigint").alias("row_count"))
