"""Jobs over uploaded flow files sent in for scoring (traffic_to_score).

Rows are aligned to the saved scaler's 66 model features (absent, null, NaN
or infinite values scale to 0), scored with the retrained detectors row by
row and over every 10-row window within a file, and explained by the
features that differ most from typical benign traffic.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions import advice
from flowsentry.functions.numeric import finite_or_null, sigmoid
from flowsentry.operators import detect, drift, features, ranking
from flowsentry.plans.flows import clean_table, scaled_clean
from flowsentry.schema import BENIGN, ID_COLUMNS, LABEL, WINDOW_LENGTH
from flowsentry.session import materialize, run_folder
from flowsentry.sources.params import Scaler, collect_bounded, load_detectors, load_scaler
from flowsentry.sources.tables import read_table


def distinct_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """traffic_to_score with re-delivered rows (same file and line) counted once."""
    return read_table(spark, data_dir, "traffic_to_score").dropDuplicates(list(ID_COLUMNS))


def aligned_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler]:
    scaler = load_scaler(spark, data_dir)
    uploads = distinct_uploads(spark, data_dir)
    return uploads.select(*ID_COLUMNS, *features.aligned_z(uploads, scaler)), scaler


def score_aligned(aligned: DataFrame, detectors: dict, stage: str = "robust", length: int = WINDOW_LENGTH) -> DataFrame:
    """Aligned upload rows (z columns, source_file, line_no) with their position in the file,
    ``row_probability`` and ``window_probability``, that of the window ending at the row
    (null for the first L - 1 rows of a file). Both come from one pass."""
    positioned = ranking.file_positions(aligned)
    scored = positioned.withColumn("row_probability", sigmoid(detect.row_logit(detectors[(stage, "tabular")])))
    both = detect.window_logit_columns(scored, detectors[(stage, "sequence")], "source_file", "position",
                                       length, keep_all=True)
    return both.withColumn("window_probability", sigmoid(F.col("logit"))).drop("logit")


def list_scores(scored: DataFrame) -> DataFrame:
    """One output row for each row score and each window score."""
    kinds = F.array(
        F.struct(F.lit("row").alias("kind"), F.col("row_probability").alias("p")),
        F.struct(F.lit("window").alias("kind"), F.col("window_probability").alias("p")))
    out = scored.select("source_file", "position", "line_no", F.inline(kinds)).filter(F.col("p").isNotNull())
    return out.select("source_file", "kind", "position", "line_no", F.bround("p", 6).alias("attack_probability"),
                      detect.flag(F.col("p")).alias("predicted_binary_label"))


def score_upload_frame(aligned: DataFrame, detectors: dict, stage: str = "robust",
                       length: int = WINDOW_LENGTH) -> DataFrame:
    """Row and window scores of aligned upload rows, as separate output rows."""
    return list_scores(score_aligned(aligned, detectors, stage, length))


def score_files(spark: SparkSession, data_dir: str, stage: str = "robust", out_dir: str | None = None) -> DataFrame:
    """Score every uploaded file.

    Under ``out_dir``, ``rows`` gets the aligned features with their scores and ``windows`` the
    window predictions, both in one folder for each uploaded file that has any."""
    aligned, _ = aligned_uploads(spark, data_dir)
    target = out_dir or run_folder(spark, "scored-files")
    by_file = F.col("source_file").alias("file")
    scored = materialize(score_aligned(aligned, load_detectors(spark, data_dir), stage).select("*", by_file),
                         os.path.join(target, "rows"), ("file",))
    listed = list_scores(scored)
    listed.filter(F.col("kind") == "window").select("*", by_file).write.partitionBy("file").parquet(
        os.path.join(target, "windows"))
    return listed


def summarize_file_scores(scored: DataFrame) -> DataFrame:
    def count(kind: str, flagged: bool = False) -> Column:
        cond = F.col("kind") == kind
        if flagged:
            cond = cond & (F.col("predicted_binary_label") == 1)
        return F.count_if(cond).cast("bigint")
    return scored.groupBy("source_file").agg(
        count("row").alias("rows_scored"), count("row", True).alias("rows_flagged"),
        count("window").alias("windows_scored"), count("window", True).alias("windows_flagged"))


def file_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned, _ = aligned_uploads(spark, data_dir)
    return summarize_file_scores(score_upload_frame(aligned, load_detectors(spark, data_dir)))


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned, scaler = aligned_uploads(spark, data_dir)
    return features.inverse_scale(aligned, scaler, list(ID_COLUMNS))


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the uploads has moved from the clean flows.

    ``drift`` is the two-sample Kolmogorov-Smirnov distance: the largest gap between the
    shares of values up to any point. Uploaded values are rounded to FLOAT as clean flows are."""
    scaler = load_scaler(spark, data_dir)
    uploads = distinct_uploads(spark, data_dir)
    by_name: dict[str, str] = {}
    for c in uploads.columns:
        by_name.setdefault(c.strip(), c)
    usable = [finite_or_null(F.col(f"`{by_name[c]}`").cast("float").cast("double")) if c in by_name
              else F.lit(None).cast("double") for c in scaler.columns]
    return drift.feature_drift(clean_table(spark, data_dir).select(*scaler.columns),
                               uploads.select(*[v.alias(c) for v, c in zip(usable, scaler.columns)]),
                               dict(zip(scaler.columns, scaler.features)))


def benign_centroid(spark: SparkSession, data_dir: str, scaler: Scaler) -> list[float]:
    """Mean z of the clean benign flows, one value per model feature (a
    66-value aggregate, collected)."""
    scaled, _ = scaled_clean(spark, data_dir)
    benign = scaled.filter(F.col(LABEL) == BENIGN)
    row = collect_bounded(benign.agg(*[F.avg(c).alias(c) for c in scaler.columns]), 1)[0]
    return [0.0 if row[c] is None else float(row[c]) for c in scaler.columns]


def shift_arrays(aligned: DataFrame, scaler: Scaler, morphed: list[float], keep: list[str],
                 k: int = 5) -> DataFrame:
    """keep... and ``top``: the k model features with the largest
    |morphed - original| in rank order, ties by scaler position."""
    entries = F.array(*[
        F.struct((-F.abs(F.lit(morphed[i]) - F.col(c))).alias("neg_gap"), F.lit(i).alias("pos"),
                 F.lit(scaler.features[i]).alias("feature"), F.col(c).alias("original"),
                 F.lit(morphed[i]).alias("morphed"))
        for i, c in enumerate(scaler.columns)
    ])
    return aligned.select(*keep, F.slice(F.sort_array(entries), 1, k).alias("top"))


def explode_shifts(arrays: DataFrame, keep: list[str]) -> DataFrame:
    exploded = arrays.select(*keep, F.posexplode("top").alias("r", "e"))
    return exploded.select(
        *keep, (F.col("r") + 1).cast("int").alias("rank"), "e.feature", "e.original", "e.morphed",
        F.when(F.col("e.morphed") - F.col("e.original") > 0, "increased").otherwise("decreased").alias("shift"))


def advice_rows(arrays: DataFrame, keep: list[str], limit: int = 4) -> DataFrame:
    """Distinct advice texts per row in shift-rank order, at most ``limit``;
    computed inside each row, so no shuffle."""
    ordered = F.array_distinct(F.transform(F.col("top"), lambda e: advice.advice_text(e["feature"])))
    return arrays.select(*keep, F.posexplode(F.slice(ordered, 1, limit)).alias("r", "advice")).select(
        *keep, (F.col("r") + 1).cast("int").alias("advice_rank"), "advice")


def _upload_shift_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned, scaler = aligned_uploads(spark, data_dir)
    morphed = benign_centroid(spark, data_dir, scaler)
    return shift_arrays(aligned, scaler, morphed, list(ID_COLUMNS))


def top_feature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_shifts(_upload_shift_arrays(spark, data_dir), list(ID_COLUMNS))


def countermeasures(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice_rows(_upload_shift_arrays(spark, data_dir), list(ID_COLUMNS))
