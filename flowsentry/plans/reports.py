"""Jobs over saved training-run reports: metric scans, a keyed table of the
latest metrics, stage comparisons, loss curves and generator feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.sources import reports as rp
from flowsentry.sources.keyed_table import KeyedTable
from flowsentry.sources.tables import read_table
from flowsentry.session import run_folder

METRIC_KEY = ("run", "stage", "split")


def scan_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.metric_versions(read_table(spark, data_dir, "report_files"))


def latest_metrics(versions: DataFrame) -> DataFrame:
    """The newest readable version per (run, stage, split)."""
    return latest_metrics_merge(versions.drop("file_name"))


def metrics_table(path: str) -> KeyedTable:
    return KeyedTable(path, key=METRIC_KEY, order="modified_at", merge=latest_metrics_merge)


def latest_metrics_merge(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest modified_at wins (ties broken by the values)."""
    cols = ["modified_at", *rp.METRIC_NAMES]
    newest = F.max(F.struct(*cols)).alias("v")
    return rows.groupBy(*METRIC_KEY).agg(newest).select(*METRIC_KEY, *[F.col(f"v.{c}").alias(c) for c in cols])


def upsert_run_metrics(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge report versions into a keyed table batch by batch, in
    modified_at order, as they would arrive; returns the final table."""
    versions = scan_run_reports(spark, data_dir).drop("file_name")
    table = metrics_table(run_folder(spark, "run-metrics"))
    bounds = versions.agg(F.percentile_approx(F.unix_micros("modified_at"),
                                              [i / batches for i in range(1, batches)]).alias("q")).collect()[0]["q"]
    edges = [None, *sorted(set(bounds or [])), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = versions
        if lo is not None:
            part = part.filter(F.unix_micros("modified_at") > F.lit(lo))
        if hi is not None:
            part = part.filter(F.unix_micros("modified_at") <= F.lit(hi))
        table.merge(spark, part)
    return table.read(spark)


def stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_metrics(scan_run_reports(spark, data_dir))
    return compare_stages(latest)


def compare_stages(latest: DataFrame) -> DataFrame:
    long = latest.select("run", "stage", "split", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in rp.METRIC_NAMES])))
    long = long.filter(F.col("stage").isin("baseline", "robust"))
    wide = long.groupBy("run", "split", "metric").agg(
        F.coalesce(F.max(F.when(F.col("stage") == "baseline", F.col("value"))), F.lit(0.0)).alias("baseline"),
        F.coalesce(F.max(F.when(F.col("stage") == "robust", F.col("value"))), F.lit(0.0)).alias("robust"))
    lower_better = F.col("metric").isin("false_positive_rate", "false_negative_rate")
    return wide.select(
        "run", "split", "metric", "baseline", "robust",
        F.when(F.col("baseline") != 0, 100.0 * (F.col("robust") - F.col("baseline")) / F.col("baseline"))
        .alias("change_pct"),
        F.when(lower_better, F.col("robust") < F.col("baseline"))
        .otherwise(F.col("robust") > F.col("baseline")).alias("improved"))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch rows of the newest version of every stage's training history:
    run, stage, epoch and the four losses (null for empty or nan cells)."""
    reports = read_table(spark, data_dir, "report_files")
    stage = F.regexp_extract(F.col("path"), r"(?:^|/)(baseline|robust)_training_history\.csv$", 1)
    files = rp.newest_versions(reports.filter(stage != ""))
    lines = rp.csv_report_lines(files, rp.HISTORY_COLUMNS)
    return lines.select(
        rp.run_name(F.col("path")).alias("run"),
        F.regexp_extract(F.col("path"), r"(baseline|robust)_training_history\.csv$", 1).alias("stage"),
        F.col("line_no").alias("epoch"),
        *[rp.cell_number(F.col(c)).alias(c) for c in rp.HISTORY_COLUMNS])


def history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "report_files")
    stage = F.regexp_extract(F.col("path"), r"(?:^|/)(baseline|robust)_training_history\.csv$", 1)
    return reports.filter(stage != "").select(rp.run_name(F.col("path")).alias("run")).distinct()


def loss_curve_join(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = history_lines(spark, data_dir)
    base = lines.filter(F.col("stage") == "baseline").select(
        "run", "epoch", F.col("tabular_validation_loss").alias("baseline"))
    robust = lines.filter(F.col("stage") == "robust").select(
        "run", "epoch", F.col("tabular_validation_loss").alias("robust"))
    joined = base.join(robust, on=["run", "epoch"], how="full")
    return joined.select("run", F.col("epoch").cast("int").alias("epoch"),
                         F.coalesce("baseline", F.lit(0.0)).alias("baseline"),
                         F.coalesce("robust", F.lit(0.0)).alias("robust"))


def final_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = history_lines(spark, data_dir)
    last = lines.groupBy("run", "stage").agg(
        F.max_by("tabular_train_loss", "epoch").alias("final"), F.count(F.lit(1)).alias("epochs"))
    per_run = last.groupBy("run").agg(
        F.max(F.when(F.col("stage") == "baseline", F.struct("final"))).alias("b"),
        F.max(F.when(F.col("stage") == "robust", F.struct("final"))).alias("r"))
    runs = history_files(spark, data_dir)
    joined = runs.join(per_run, on="run", how="left")
    b = F.when(F.col("b").isNull(), F.lit(0.0)).otherwise(F.col("b.final"))
    r = F.when(F.col("r").isNull(), F.lit(0.0)).otherwise(F.col("r.final"))
    staged = joined.select("run", b.alias("baseline_final"), r.alias("robust_final"))
    divisor = F.when(F.col("baseline_final") == 0, F.lit(1.0)).otherwise(F.col("baseline_final"))
    reduction = F.when(F.col("robust_final") < F.col("baseline_final"),
                       F.round(100.0 * (F.col("baseline_final") - F.col("robust_final")) / divisor, 1))
    return staged.select("run", "baseline_final", "robust_final", reduction.alias("reduction_pct"))


def scan_generator_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "report_files")
    files = rp.newest_versions(reports.filter(F.col("path").endswith("generator_feedback.csv")))
    lines = rp.csv_report_lines(files, rp.FEEDBACK_COLUMNS)
    round_text = F.trim(F.col("round_id"))
    valid = lines.filter(round_text.rlike(r"^[+-]?[0-9]+$"))
    return valid.select(
        rp.run_name(F.col("path")).alias("run"), round_text.try_cast("int").alias("round_id"),
        *[rp.cell_number(F.col(c)).alias(c) for c in rp.FEEDBACK_COLUMNS[1:]]
    ).filter(F.col("round_id").isNotNull())
