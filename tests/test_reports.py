"""Saved run reports: NaN literals, unreadable files, newest versions, and
the keyed metrics table's merge laws.

The report contents below are made up for the test."""

from __future__ import annotations

import datetime as dt

from flowsentry.plans import reports
from flowsentry.sources import reports as rp


def report_frame(spark, rows):
    return spark.createDataFrame(rows, "path STRING, modified_at TIMESTAMP, content STRING")


T0 = dt.datetime(2026, 3, 2)


def metrics_doc(stage, split, acc, auc="NaN"):
    return (f'{{"split": "{split}", "stage": "{stage}", "accuracy": {acc}, "precision": 1.0, "recall": 0.5, '
            f'"f1": 0.6, "roc_auc": {auc}, "false_positive_rate": 0.0, "false_negative_rate": 0.5}}')


ROWS = [
    ("runs/r1/training/baseline_test_tabular_metrics.json", T0, metrics_doc("baseline", "test_tabular", 0.5)),
    ("runs/r1/training/baseline_test_tabular_metrics.json", T0 + dt.timedelta(hours=1),
     metrics_doc("baseline", "test_tabular", 0.7, "0.8")),
    ("runs/r1/training/robust_test_tabular_metrics.json", T0, metrics_doc("robust", "test_tabular", 0.9)),
    ("runs/r1/training/robust_test_tabular_metrics.json", T0 + dt.timedelta(hours=2), '{"split": "test_tab'),
    ("runs/r1/training/robust_training_history.csv", T0,
     "tabular_train_loss,sequence_train_loss,tabular_validation_loss,sequence_validation_loss\n"
     "0.5,0.4,0.45,0.41\n0.3,,nan,0.2\n"),
    ("runs/r1/training/baseline_training_history.csv", T0, ""),
]


def test_keyed_table_newest_wins_and_merging_is_idempotent(spark, tmp_path):
    versions = rp.metric_versions(report_frame(spark, ROWS)).drop("file_name")
    table = reports.metrics_table(str(tmp_path / "metrics"))
    table.merge(spark, versions.filter(versions.modified_at > T0))
    table.merge(spark, versions.filter(versions.modified_at <= T0))
    first = sorted(map(tuple, table.read(spark).collect()))
    table.merge(spark, versions)
    assert sorted(map(tuple, table.read(spark).collect())) == first
    one_pass = reports.metrics_table(str(tmp_path / "once"))
    one_pass.merge(spark, versions)
    assert sorted(map(tuple, one_pass.read(spark).collect())) == first
    by_stage = {r["stage"]: r for r in table.read(spark).collect()}
    assert by_stage["baseline"]["accuracy"] == 0.7 and by_stage["robust"]["accuracy"] == 0.9


def test_history_lines_number_epochs_and_read_nan_as_null(spark):
    lines = rp.csv_report_lines(rp.newest_versions(report_frame(spark, ROWS[4:5])), rp.HISTORY_COLUMNS)
    got = sorted((r["line_no"], r["tabular_validation_loss"]) for r in lines.collect())
    assert got == [(1, "0.45"), (2, "nan")]
    parsed = lines.select(rp.cell_number(lines["tabular_validation_loss"]).alias("v")).collect()
    assert sorted(r["v"] for r in parsed if r["v"] is not None) == [0.45]
