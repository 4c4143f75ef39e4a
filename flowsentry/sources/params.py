"""Saved feature scaler and linear detectors.

Both are parameter tables whose size is fixed by the feature count (66
scaler rows, one weight per feature and window statistic), not by the data.
They are read once per job on the driver, after a size check, and turned into
column expressions, so scoring is a single narrow projection inside
whole-stage code generation: no join and no shuffle per scored row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.schema import column_name
from flowsentry.sources.tables import read_table

MAX_PARAMETER_ROWS = 100_000
WINDOW_STATS = ("mean", "std", "last", "delta")


def collect_bounded(df: DataFrame, limit: int = MAX_PARAMETER_ROWS) -> list:
    """Collect a parameter table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"parameter table holds more than {limit} rows; refusing to collect it")
    return rows


@dataclass(frozen=True)
class Scaler:
    """z = (x - center) / scale per model feature, in model feature order."""

    features: tuple[str, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column_name(f) for f in self.features)

    def z(self, i: int, x: Column) -> Column:
        return (x.cast("double") - F.lit(self.center[i])) / F.lit(self.scale[i])

    def unscale(self, i: int, z: Column) -> Column:
        return z * F.lit(self.scale[i]) + F.lit(self.center[i])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, c, s) for i, (f, c, s) in enumerate(zip(self.features, self.center, self.scale))]
        return spark.createDataFrame(rows, "feature STRING, position INT, center DOUBLE, scale DOUBLE")


def scaler_from_frame(params: DataFrame) -> Scaler:
    rows = sorted(collect_bounded(params.select("feature", "position", "center", "scale")),
                  key=lambda r: r["position"])
    return Scaler(tuple(r["feature"] for r in rows), tuple(float(r["center"]) for r in rows),
                  tuple(float(r["scale"]) for r in rows))


def load_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return scaler_from_frame(read_table(spark, data_dir, "scaler_params"))


@dataclass(frozen=True)
class LinearDetector:
    """A saved linear detector: s = intercept + sum of weight x input.

    For a row detector the inputs are the z values; for a window detector
    they are per-feature window statistics (mean, std, last, delta)."""

    stage: str
    detector: str
    intercept: float
    weights: dict

    def logit(self, inputs: dict) -> Column:
        """``inputs`` maps a weight key (feature, or (feature, stat)) to a Column."""
        total = F.lit(self.intercept)
        for key_, w in self.weights.items():
            total = total + F.lit(w) * inputs[key_]
        return total


def detectors_from_frame(weights: DataFrame) -> dict[tuple[str, str], LinearDetector]:
    """Detectors by (stage, detector).

    The intercept is the row with neither feature nor window statistic (the
    lowest weight_id when several qualify).  A window-detector weight needs
    a statistic and every weight a feature; rows lacking them cannot be
    applied and are ignored."""
    rows = collect_bounded(weights.select("weight_id", "stage", "detector", "feature", "window_stat", "weight"))
    grouped: dict[tuple[str, str], dict] = {}
    intercepts: dict[tuple[str, str], tuple[int, float]] = {}
    for r in sorted(rows, key=lambda r: r["weight_id"]):
        k = (r["stage"], r["detector"])
        grouped.setdefault(k, {})
        if r["feature"] is None:
            if r["window_stat"] is None and k not in intercepts:
                intercepts[k] = (r["weight_id"], float(r["weight"]))
        elif r["detector"] == "sequence":
            if r["window_stat"] in WINDOW_STATS:
                grouped[k][(r["feature"], r["window_stat"])] = float(r["weight"])
        else:
            grouped[k][r["feature"]] = float(r["weight"])
    return {k: LinearDetector(k[0], k[1], intercepts.get(k, (0, 0.0))[1], w) for k, w in grouped.items()}


def load_detectors(spark: SparkSession, data_dir: str) -> dict[tuple[str, str], LinearDetector]:
    return detectors_from_frame(read_table(spark, data_dir, "detector_weights"))
