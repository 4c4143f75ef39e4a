"""Label encoding, feature selection, scaling and correlation.

Fitting a transform (a dictionary, a feature list, a scaler) is one Spark
aggregation whose result has one row per class or per feature; that small
result is what reaches the driver, never the rows themselves.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.functions.numeric import finite_or_null
from flowsentry.operators.profile import column_spread
from flowsentry.sources.params import Scaler, collect_bounded
from flowsentry.schema import BENIGN, FEATURE_BY_COLUMN, FLOW_COLUMNS, LABEL


def label_dictionary(clean: DataFrame, benign: str = BENIGN) -> DataFrame:
    """label, label_id (0-based, code-point order), row_count, label_binary."""
    counts = clean.groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    everything = Window.partitionBy()
    has_benign = F.max((F.col(LABEL) == benign).cast("int")).over(everything) > 0
    ids = F.row_number().over(Window.orderBy(LABEL)) - 1
    return counts.select(
        LABEL, ids.cast("int").alias("label_id"), "row_count",
        F.when(has_benign, (F.col(LABEL) != benign).cast("tinyint")).otherwise(F.lit(1).cast("tinyint"))
        .alias("label_binary"),
    )


def encode_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach label_multiclass and label_binary from a label dictionary (one row per class)."""
    mapping = dictionary.select(LABEL, F.col("label_id").alias("label_multiclass"), "label_binary")
    return df.join(mapping, on=LABEL, how="inner")


def variance_table(df: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS) -> DataFrame:
    """(feature, position, variance, min, max) per column; variance is population."""
    return column_spread(df, columns).select("feature", "position", "variance", "min", "max")


def select_by_variance(df: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS,
                       threshold: float = 0.0) -> list[tuple[int, str, str, float]]:
    """Kept columns as (raw position, column, feature, variance) in raw order.

    A column is kept when its population variance exceeds ``threshold`` and
    it is not constant (min < max).  Raises when nothing is kept."""
    rows = collect_bounded(variance_table(df, columns))
    kept = sorted(
        (r["position"], columns[r["position"]], r["feature"], float(r["variance"]))
        for r in rows
        if r["variance"] is not None and r["min"] is not None and r["min"] < r["max"]
        and r["variance"] > threshold
    )
    if not kept:
        raise ValueError(f"no feature has variance above {threshold}")
    return kept


def fit_standard_scaler(df: DataFrame, columns: tuple[str, ...]) -> Scaler:
    """Mean and population standard deviation per column; a constant column
    gets scale 1, so it scales to 0."""
    stats = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value").groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    by_col = {r["column"]: r for r in collect_bounded(stats)}
    centers, scales = [], []
    for c in columns:
        r = by_col.get(c, {"mean": 0.0, "std": None, "min": None, "max": None})
        constant = r["min"] == r["max"] or not r["std"]
        centers.append(float(r["mean"]))
        scales.append(1.0 if constant else float(r["std"]))
    return Scaler(tuple(FEATURE_BY_COLUMN.get(c, c) for c in columns), tuple(centers), tuple(scales))


def fit_minmax_scaler(df: DataFrame, columns: tuple[str, ...]) -> Scaler:
    """(x - min) / (max - min); a constant column gets range 1, so it scales to 0."""
    stats = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value").groupBy("column").agg(
        F.min("value").alias("min"), F.max("value").alias("max"))
    by_col = {r["column"]: r for r in collect_bounded(stats)}
    centers, scales = [], []
    for c in columns:
        lo, hi = (by_col[c]["min"], by_col[c]["max"]) if c in by_col else (0.0, 0.0)
        centers.append(float(lo))
        scales.append(float(hi - lo) if hi > lo else 1.0)
    return Scaler(tuple(FEATURE_BY_COLUMN.get(c, c) for c in columns), tuple(centers), tuple(scales))


def apply_scaler(df: DataFrame, scaler: Scaler, keep: list[str], source_columns: tuple[str, ...] | None = None,
                 as_float: bool = False) -> DataFrame:
    """``keep`` columns plus one scaled column per scaler feature (named by column name)."""
    source_columns = source_columns or scaler.columns
    out_type = "float" if as_float else "double"
    return df.select(*keep, *[scaler.z(i, F.col(src)).cast(out_type).alias(name)
                             for i, (src, name) in enumerate(zip(source_columns, scaler.columns))])


def aligned_z(df: DataFrame, scaler: Scaler) -> list[Column]:
    """Model-feature z values of a scoring table, aligned to the scaler.

    Column names are matched after removing edge whitespace (first match
    wins).  A finite value x gives (x - center) / scale; null, NaN, infinite
    or an absent column gives 0.  Other columns are ignored."""
    by_name: dict[str, str] = {}
    for c in df.columns:
        by_name.setdefault(c.strip(), c)
    out = []
    for i, name in enumerate(scaler.columns):
        src = by_name.get(name)
        if src is None:
            out.append(F.lit(0.0).alias(name))
        else:
            x = finite_or_null(F.col(f"`{src}`").cast("double"))
            out.append(F.coalesce(scaler.z(i, x), F.lit(0.0)).alias(name))
    return out


def inverse_scale(scaled: DataFrame, scaler: Scaler, keep: list[str]) -> DataFrame:
    """Long (keep..., feature, raw_value) with raw_value = z x scale + center."""
    cols = scaler.columns
    return scaled.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(scaler.features[i]).alias("feature"),
                 scaler.unscale(i, F.col(c)).alias("raw_value"))
        for i, c in enumerate(cols)
    ])))


def pearson_matrix(df: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Pearson correlation matrix of the columns; None where a column is constant.

    Columns are first standardised with exact means and deviations, then
    MLlib's distributed Gramian gives the matrix; standardising first keeps
    large-magnitude columns (durations in microseconds) numerically exact."""
    if not columns:
        return []
    stats = collect_bounded(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
            [], list(columns), "column", "value").groupBy("column").agg(
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max")))
    by_col = {r["column"]: r for r in stats}
    if any(by_col.get(c) is None or by_col[c]["min"] is None for c in columns):
        return [[None] * len(columns) for _ in columns]
    constant = [by_col[c]["min"] == by_col[c]["max"] or not by_col[c]["std"] for c in columns]
    standardised = df.select(*[
        (F.lit(0.0) if constant[i] else
         (F.col(c).cast("double") - F.lit(by_col[c]["mean"])) / F.lit(by_col[c]["std"])).alias(f"s{i}")
        for i, c in enumerate(columns)
    ])
    vectors = VectorAssembler(inputCols=[f"s{i}" for i in range(len(columns))], outputCol="v").transform(standardised)
    matrix = Correlation.corr(vectors, "v", "pearson").head()[0].toArray()
    n = len(columns)
    out: list[list[float | None]] = []
    for i in range(n):
        row = []
        for j in range(n):
            if constant[i] or constant[j]:
                row.append(None)
            elif i == j:
                row.append(1.0)
            else:
                row.append(max(-1.0, min(1.0, float(matrix[i][j]))))
        out.append(row)
    return out


def correlation_pairs(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature_a, feature_b, correlation) for every ordered pair, diagonal included."""
    m = pearson_matrix(df, columns)
    names = [FEATURE_BY_COLUMN.get(c, c) for c in columns]
    rows = [(names[i], names[j], m[i][j]) for i in range(len(columns)) for j in range(len(columns))]
    return spark.createDataFrame(rows, "feature_a STRING, feature_b STRING, correlation DOUBLE")


def label_correlation(spark: SparkSession, df: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS,
                      k: int = 20) -> DataFrame:
    """Top k columns by |Pearson correlation with label_binary|, ties by name."""
    m = pearson_matrix(df, ["label_binary", *columns])
    scored = [(FEATURE_BY_COLUMN.get(c, c), m[0][i + 1]) for i, c in enumerate(columns) if m[0][i + 1] is not None]
    scored.sort(key=lambda t: (-abs(t[1]), t[0]))
    rows = [(rank + 1, f, r, abs(r)) for rank, (f, r) in enumerate(scored[:k])]
    return spark.createDataFrame(rows, "rank INT, feature STRING, correlation DOUBLE, abs_correlation DOUBLE")


def correlation_prune(spark: SparkSession, df: DataFrame, columns: tuple[str, ...] = FLOW_COLUMNS,
                      threshold: float = 0.98) -> DataFrame:
    """Mark each column dropped when |corr| with any earlier column exceeds the threshold."""
    m = pearson_matrix(df, list(columns))
    rows = []
    for j, c in enumerate(columns):
        earlier = next((i for i in range(j) if m[i][j] is not None and abs(m[i][j]) > threshold), None)
        rows.append((j, FEATURE_BY_COLUMN.get(c, c), earlier is None,
                     None if earlier is None else FEATURE_BY_COLUMN.get(columns[earlier], columns[earlier])))
    return spark.createDataFrame(rows, "position INT, feature STRING, kept BOOLEAN, correlated_with STRING")


def class_centroids(scaled: DataFrame, scaler: Scaler) -> DataFrame:
    """(label, feature, mean_value): mean z per class and model feature."""
    cols = scaler.columns
    means = scaled.groupBy(LABEL).agg(*[F.avg(c).alias(c) for c in cols])
    return means.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(scaler.features[i]).alias("feature"), F.col(c).alias("mean_value"))
        for i, c in enumerate(cols)
    ])))
