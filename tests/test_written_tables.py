"""Jobs that leave tables behind: what they write can be read back and agrees with what they return."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowsentry.plans import requests, traffic


def rows(df):
    return sorted(map(str, df.collect()))


def test_uploaded_files_are_written_with_features_and_predictions(spark, sf0001, tmp_path):
    out = str(tmp_path / "scored")
    listed = traffic.score_files(spark, sf0001, out_dir=out)
    written = spark.read.parquet(os.path.join(out, "rows"))
    assert written.count() == listed.filter("kind = 'row'").count() == traffic.distinct_uploads(spark, sf0001).count()
    assert {"flow_duration", "idle_min", "row_probability"} <= set(written.columns)
    windows = spark.read.parquet(os.path.join(out, "windows"))
    assert rows(windows.select(*listed.columns)) == rows(listed.filter("kind = 'window'"))
    files = {name for name in os.listdir(os.path.join(out, "windows")) if name.startswith("file=")}
    assert len(files) == windows.select("source_file").distinct().count()


def test_rejected_requests_go_to_quarantine(spark, sf0001, tmp_path):
    all_rejected = requests.quarantine_bad_requests(spark, sf0001)
    requests.replay_score_requests(spark, sf0001, str(tmp_path / "replay"))
    requests.parse_json_requests(spark, sf0001, str(tmp_path / "json"))
    assert rows(spark.read.parquet(str(tmp_path / "replay"))) == rows(all_rejected)
    assert rows(spark.read.parquet(str(tmp_path / "json"))) == rows(
        all_rejected.filter(F.col("content_type") == "application/json"))
