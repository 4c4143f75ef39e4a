"""Profiling of raw and clean flow tables.

Per-column statistics are computed on a long (feature, value) view made by
``unpivot``: the expansion is narrow, and every aggregate below is partially
aggregated per task before the shuffle, so the exchange carries one row per
feature per task whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.schema import BENIGN, FEATURE_BY_COLUMN, FLOW_COLUMNS, LABEL
from flowsentry.session import materialize


def long_values(df: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """(column, value) for every cell of the given columns, values as DOUBLE."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column", "value")


def _with_names(stats: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per-column results with ``feature``, the column's display name, and ``position`` in ``columns``."""
    names = F.array(*[F.lit(FEATURE_BY_COLUMN.get(c, c)) for c in columns])
    at = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column")).cast("int")
    return stats.withColumn("position", at - 1).withColumn("feature", F.element_at(names, at)).drop("column")


def exact_quantiles(long: DataFrame, probabilities: list[float]) -> DataFrame:
    """(column, q): quantiles of every column, interpolated linearly at p x (count - 1).

    Equal values are counted together and the counts are sorted into ranges of even
    size, whatever the spread of the values. Ranks then run inside each range, from the
    number of values in the ranges before it, so no task holds a whole column."""
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("column", "range").agg(F.sum("n").alias("n"))
    column = Window.partitionBy("column")
    starts = sizes.select("column", "range", F.sum("n").over(column).alias("total"),
                          (F.sum("n").over(column.orderBy("range")) - F.col("n")).alias("before"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    ranked = ranged.join(starts, ["column", "range"]).select("column", "value", "total", "n", end.alias("end"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") - F.col("n") <= rank) & (rank < F.col("end")), F.col("value")))

    places = [F.lit(p) * (F.col("total") - 1) for p in probabilities]
    found = ranked.groupBy("column").agg(F.max("total").alias("total"), *[
        v for i, place in enumerate(places)
        for v in (value_at(F.floor(place)).alias(f"low{i}"), value_at(F.ceil(place)).alias(f"high{i}"))])
    return found.select("column", F.array(*[
        F.col(f"low{i}") + (place - F.floor(place)) * (F.col(f"high{i}") - F.col(f"low{i}"))
        for i, place in enumerate(places)]).alias("q"))


def dataset_overview(raw: DataFrame) -> DataFrame:
    """rows, columns, repeated rows (nulls equal), null cells and columns holding nulls.

    One aggregation by whole row (copies collapse map-side), then one global
    aggregation over the distinct rows, weighting each by its copy count."""
    cols = raw.columns
    fields = [F.col(f"`{c}`") for c in cols]
    grouped = raw.groupBy(F.struct(*fields).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    row_nulls = sum((F.col(f"row.`{c}`").isNull().cast("long") for c in cols), F.lit(0))
    col_flags = [F.max(F.col(f"row.`{c}`").isNull().cast("int")).alias(f"f{i}") for i, c in enumerate(cols)]
    totals = grouped.agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("n") * row_nulls).alias("null_cells"),
        *col_flags,
    )
    with_nulls = sum((F.coalesce(F.col(f"f{i}"), F.lit(0)) for i in range(len(cols))), F.lit(0))
    return totals.select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        with_nulls.cast("int").alias("columns_with_nulls"),
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """(column, null_count) for every stored column, zeros included."""
    cols = raw.columns
    flags = raw.select(*[F.col(f"`{c}`").isNull().cast("int").alias(f"n{i}") for i, c in enumerate(cols)])
    sums = flags.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("bigint").alias(f"n{i}")
                       for i in range(len(cols))])
    stacked = sums.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)
    ])))
    return stacked


def top_missing(null_count_table: DataFrame, k: int = 20) -> DataFrame:
    """The k columns with most nulls (only those with any), ties by name."""
    ranked = null_count_table.filter(F.col("null_count") > 0).orderBy(
        F.col("null_count").desc(), F.col("column").asc()).limit(k)
    w = Window.orderBy(F.col("null_count").desc(), F.col("column").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "column", "null_count")


def label_distribution(clean: DataFrame, benign: str = BENIGN) -> DataFrame:
    """Rows per class (level 'class') and per benign/attack group (level 'binary')."""
    classes = clean.groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    binary = classes.agg(
        F.coalesce(F.sum(F.when(F.col(LABEL) == benign, F.col("row_count"))), F.lit(0)).alias("benign"),
        F.coalesce(F.sum(F.when(F.col(LABEL) != benign, F.col("row_count"))), F.lit(0)).alias("attack"),
    ).select(F.inline(F.array(
        F.struct(F.lit("binary").alias("level"), F.lit(benign).alias(LABEL), F.col("benign").cast("bigint").alias("row_count")),
        F.struct(F.lit("binary").alias("level"), F.lit("ATTACK").alias(LABEL), F.col("attack").cast("bigint").alias("row_count")),
    )))
    both = classes.select(F.lit("class").alias("level"), LABEL, "row_count").unionByName(binary)
    total = F.sum(F.when(F.col("level") == "class", F.col("row_count"))).over(Window.partitionBy())
    return both.select("level", LABEL, "row_count",
                       F.coalesce(F.bround(F.try_divide(100.0 * F.col("row_count"), total), 1), F.lit(0.0)).alias("percentage"))


def numeric_summary(clean: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, also of columns without values.

    Exact quartiles take a second pass over the values (``exact_quantiles``). With
    ``approximate`` they come from a quantile sketch of rank error 1/accuracy in the
    first pass."""
    long = long_values(clean, columns)
    quartiles = [0.25, 0.5, 0.75]
    stats = long.groupBy("column").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.percentile_approx("value", quartiles, accuracy).alias("q")] if approximate else []),
    )
    if not approximate:
        stats = stats.join(exact_quantiles(long, quartiles), "column", "left")
    every = clean.sparkSession.createDataFrame([(c,) for c in columns], "column STRING")
    return _with_names(every.join(stats, "column", "left"), columns).select(
        "feature", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"), "max", "position",
    )


def column_spread(clean: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """(feature, position, count, std, var_pop, min, max) per column."""
    long = long_values(clean, columns)
    return _with_names(long.groupBy("column").agg(
        F.count("value").cast("bigint").alias("count"),
        F.stddev_samp("value").alias("std"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ), columns)


def top_spread(clean: DataFrame, k: int = 15, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """The k columns with the largest sample standard deviation, ties by name."""
    spread = column_spread(clean, columns).filter(F.col("std").isNotNull())
    order = [F.col("std").desc(), F.col("feature").asc()]
    top = spread.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feature", "std", "position")


def class_weight(clean: DataFrame, benign: str = BENIGN) -> DataFrame:
    """max(1, benign rows / max(attack rows, 1))."""
    counts = clean.agg(
        F.count_if(F.col(LABEL) == benign).cast("bigint").alias("benign_rows"),
        F.count_if(F.col(LABEL) != benign).cast("bigint").alias("attack_rows"),
    )
    weight = F.greatest(F.lit(1.0), F.col("benign_rows") / F.greatest(F.col("attack_rows"), F.lit(1)))
    return counts.select("benign_rows", "attack_rows", weight.cast("double").alias("class_weight"))
