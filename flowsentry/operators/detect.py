"""Scoring with linear detectors, and the detectors' loss.

A row detector scores s = intercept + sum_j w_j z_j; a window detector
scores s = intercept + sum over features j and statistics k of w_jk stat_jk
over the window's z values.  Probability = 1 / (1 + e^-s); the flag is
p >= 0.5, so exactly 0.5 is an attack.

For window scoring, the mean, last and delta terms are linear in z, so they
collapse to one per-row linear combination each and need one window
aggregate instead of one per feature; only the standard deviations need a
window aggregate per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.numeric import sigmoid, softplus
from flowsentry.operators import windows as win
from flowsentry.schema import column_name
from flowsentry.sources.params import LinearDetector


def row_logit(detector: LinearDetector, z: dict[str, Column] | None = None) -> Column:
    """Logit of a row detector; z defaults to the columns named by model column name."""
    inputs = {f: (z[f] if z else F.col(column_name(f))) for f in detector.weights}
    return detector.logit(inputs)


def flag(p: Column) -> Column:
    return (p >= F.lit(0.5)).cast("tinyint")


def with_scores(df: DataFrame, s: Column, prob: str = "attack_probability",
                label: str = "predicted_binary_label") -> DataFrame:
    return df.withColumn("_s", s).withColumn(prob, sigmoid(F.col("_s"))) \
        .withColumn(label, flag(F.col(prob))).drop("_s")


def stage_logits(scaled: DataFrame, detectors: dict, stages: tuple[str, ...], keep: list[str],
                 kind: str = "tabular") -> DataFrame:
    """One row per (input row, stage): keep..., stage, logit, attack_probability,
    predicted_binary_label.  All stages are computed in one pass over the input."""
    logits = [F.struct(F.lit(st).alias("stage"), row_logit(detectors[(st, kind)]).alias("logit"))
              for st in stages]
    long = scaled.select(*keep, F.inline(F.array(*logits)))
    long = long.withColumn("attack_probability", sigmoid(F.col("logit")))
    return long.withColumn("predicted_binary_label", flag(F.col("attack_probability")))


def window_logit_columns(df: DataFrame, detector: LinearDetector, file_col: str, pos_col: str,
                         length: int, block: int = 4096, keep_all: bool = False) -> DataFrame:
    """Adds ``logit`` for every row that ends a complete window of its file.

    ``df`` holds model z columns (by column name) and a dense per-file
    position.  Rows that do not end a window are dropped, or with
    ``keep_all`` kept with a null logit."""
    mean_w, last_w, delta_w, std_w = {}, {}, {}, {}
    for key_, w in detector.weights.items():
        feature, stat = key_
        target = {"mean": mean_w, "last": last_w, "delta": delta_w, "std": std_w}[stat]
        target[column_name(feature)] = w

    def combo(weights: dict) -> Column:
        total = F.lit(0.0)
        for c, w in weights.items():
            total = total + F.lit(w) * F.col(c)
        return total

    staged = df.withColumn("_m", combo(mean_w)).withColumn("_l", combo(last_w)).withColumn("_d", combo(delta_w))
    blocks = win.blocked(staged, file_col, pos_col, length, block)
    w = win.frame(file_col, pos_col, length)
    std_term = F.lit(0.0)
    for c, wt in std_w.items():
        std_term = std_term + F.lit(wt) * F.stddev_pop(c).over(w)
    logit = (F.lit(detector.intercept) + F.avg("_m").over(w) + F.col("_l")
             + (F.col("_d") - F.first("_d").over(w)) + std_term)
    scored = blocks.withColumn("logit", logit)
    if keep_all:
        own = scored.filter(~F.col("_copy")).drop("_block", "_copy")
        return own.withColumn("logit", F.when(F.col(pos_col) >= length - 1, F.col("logit"))).drop("_m", "_l", "_d")
    return win.complete_windows(scored, pos_col, length).drop("_m", "_l", "_d")


def weighted_log_loss(scored: DataFrame, weight: Column, group_cols: list[str],
                      logit: str = "logit", target: str = "label_binary") -> DataFrame:
    """Mean of w y softplus(-s) + (1 - y) softplus(s) per group, with row counts."""
    y = F.col(target).cast("double")
    s = F.col(logit)
    term = weight * y * softplus(-s) + (F.lit(1.0) - y) * softplus(s)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.avg(term), F.lit(0.0)).alias("loss"))


def class_weighted_log_loss(scored: DataFrame, group_cols: list[str], logit: str = "logit",
                            target: str = "label_binary") -> DataFrame:
    """weighted_log_loss with w = max(1, negatives / max(positives, 1)) of each group."""
    y = F.col(target)
    s = F.col(logit)
    sums = scored.groupBy(*group_cols).agg(
        F.count_if(y == 0).alias("_n0"), F.count_if(y == 1).alias("_n1"),
        F.coalesce(F.sum(F.when(y == 1, softplus(-s))), F.lit(0.0)).alias("_s1"),
        F.coalesce(F.sum(F.when(y == 0, softplus(s))), F.lit(0.0)).alias("_s0"))
    w = F.greatest(F.lit(1.0), F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1)))
    rows = F.col("_n0") + F.col("_n1")
    return sums.select(*group_cols, rows.cast("bigint").alias("rows"),
                       F.coalesce(F.try_divide(w * F.col("_s1") + F.col("_s0"), rows), F.lit(0.0)).alias("loss"))
