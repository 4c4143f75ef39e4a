"""Streams give the batch result whatever the micro-batch boundaries, with
a stop and restart in the middle, late rows and re-delivered rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from flowsentry.plans import requests as batch_requests
from flowsentry.plans import traffic
from flowsentry.sources.params import load_detectors, load_scaler
from flowsentry.streaming import requests as request_stream
from flowsentry.streaming import windows as window_stream
from flowsentry.streaming.batches import read_batches
from tests.reference import frames_match


def write_parts(frame: pd.DataFrame, folder: str, prefix: str, parts: list[pd.DataFrame]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(folder, f"{prefix}-{i:02d}.parquet"), index=False,
                        coerce_timestamps="us", allow_truncated_timestamps=True)


def stream_uploads(spark, data_dir: str, src: str, folder, **options) -> None:
    schema = spark.read.parquet(os.path.join(data_dir, "traffic_to_score.parquet")).schema
    window_stream.start_upload_stream(window_stream.read_upload_stream(spark, src, schema, files_per_batch=1), load_scaler(spark, data_dir),
                                      load_detectors(spark, data_dir), str(folder / "out"), str(folder / "ckpt"), **options).awaitTermination()


@pytest.mark.parametrize("block_lines", [2048, 7])
def test_window_stream_equals_batch_after_restart(spark, sf001, tmp_path, block_lines):
    """Blocks shorter than a window make every window cross blocks."""
    uploads = pd.read_parquet(os.path.join(sf001, "traffic_to_score.parquet"))
    uploads = uploads[uploads["source_file"].isin(uploads["source_file"].unique()[:12])]
    uploads["line_no"] += uploads["line_no"] // 40 * 30  # gaps longer than a block
    late = uploads.sample(frac=0.15, random_state=3)
    rest = uploads.drop(late.index)
    half = len(rest) // 2
    parts = [rest.iloc[:half], pd.concat([rest.iloc[half:], rest.iloc[:20]]), late]
    src = str(tmp_path / "src")
    for known in (parts[:1], parts):
        write_parts(uploads, src, "traffic_to_score", known)
        stream_uploads(spark, sf001, src, tmp_path, block_lines=block_lines)
    streamed = window_stream.read_window_scores(spark, str(tmp_path / "out")).toPandas()

    all_rows = spark.read.parquet(src).dropDuplicates(["source_file", "line_no"])
    aligned = all_rows.select("source_file", "line_no", *traffic.features.aligned_z(all_rows, load_scaler(spark, sf001)))
    expected = traffic.score_upload_frame(aligned, load_detectors(spark, sf001)).toPandas()
    assert len(expected) > len(uploads)
    ok, why = frames_match(streamed, expected, rel=1e-6, abs_tol=2e-6)
    assert ok, why


def test_a_late_row_changes_only_the_windows_around_it(spark, sf001, tmp_path):
    uploads = pd.read_parquet(os.path.join(sf001, "traffic_to_score.parquet")).head(300)
    uploads["source_file"], uploads["line_no"] = "one.csv", range(300)
    src = str(tmp_path / "src")
    for known in ([uploads.drop(index=[150])], [uploads.drop(index=[150]), uploads.iloc[[150, 20]]]):
        write_parts(uploads, src, "traffic_to_score", known)
        stream_uploads(spark, sf001, src, tmp_path, block_lines=64)
    scores = str(tmp_path / "out" / "scores")
    assert read_batches(spark, scores, only=0).where("row_probability is not null").count() == 299
    second = read_batches(spark, scores, newest_only=True)
    assert [r.line_no for r in second.where("row_probability is not null").collect()] == [150]
    changed = {r.line_no for r in second.where("window_probability is not null").collect()}
    assert set(range(150, 160)) <= changed
    assert changed - set(range(150, 160)) <= {*range(128, 137), *range(192, 201)}  # windows across the block's ends


def test_request_stream_scores_each_request_once(spark, sf001, tmp_path):
    reqs = pd.read_parquet(os.path.join(sf001, "score_requests.parquet"))
    retries = reqs.sample(n=20, random_state=1).copy()
    retries["received_at"] = retries["received_at"] + pd.Timedelta(minutes=5)
    parts = [reqs.iloc[: len(reqs) // 2], reqs.iloc[len(reqs) // 2:], retries]
    src = str(tmp_path / "src")
    scaler, detectors = load_scaler(spark, sf001), load_detectors(spark, sf001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_parts(reqs, src, "score_requests", parts[:1])
    request_stream.start_request_scoring(request_stream.read_request_stream(spark, src, files_per_batch=1),
                                         scaler, detectors, out, ckpt).awaitTermination()
    write_parts(reqs, src, "score_requests", parts)
    request_stream.start_request_scoring(request_stream.read_request_stream(spark, src, files_per_batch=1),
                                         scaler, detectors, out, ckpt).awaitTermination()
    streamed = request_stream.read_scored(spark, out).toPandas()
    expected = batch_requests.replay_score_requests(spark, sf001).toPandas()
    ok, why = frames_match(streamed, expected)
    assert ok, why


def test_verdict_counts_stream_equals_batch(spark, sf001, tmp_path):
    counts = request_stream.stream_verdict_counts(spark, sf001).toPandas()
    expected = batch_requests.verdict_summary(spark, sf001).toPandas()
    ok, why = frames_match(counts, expected)
    assert ok, why
