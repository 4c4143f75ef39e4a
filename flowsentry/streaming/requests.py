"""Streaming request scoring and running verdict counts.

Retries are removed with streaming deduplication on request_id, whose
state is checkpointed: a retry arriving in any later micro-batch adds
nothing.  Copies of a request share its body, so which copy is kept does not
change the scores.  The state keeps every request id seen; a stream that
runs forever should bound it with a watermark on received_at longer than
the longest retry delay (``dropDuplicatesWithinWatermark``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowsentry.plans.requests import count_verdicts, quarantine_frame, score_request_frame, verdicts
from flowsentry.session import run_folder
from flowsentry.sources.params import Scaler, load_detectors, load_scaler
from flowsentry.sources.tables import stream_source
from flowsentry.streaming.batches import read_batches, write_batch_once

REQUEST_SCHEMA = "request_id BIGINT, client_id STRING, received_at TIMESTAMP, content_type STRING, body STRING"


def read_request_stream(spark: SparkSession, source_dir: str, file_glob: str = "score_requests*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def first_arrivals(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["request_id"])


def start_request_scoring(stream: DataFrame, scaler: Scaler, detectors: dict, out_dir: str,
                          checkpoint: str, available_now: bool = True):
    """Start the scoring stream: scored records to out_dir/scored, rejects to
    out_dir/quarantine, one folder per micro-batch id."""
    deduped = first_arrivals(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = score_request_frame(batch, scaler, detectors)
        write_batch_once(scored, os.path.join(out_dir, "scored"), batch_id)
        write_batch_once(quarantine_frame(batch), os.path.join(out_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "scored"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score score_requests as a stream to completion; the appended result table."""
    folder = run_folder(spark, "request-stream")
    query = start_request_scoring(read_request_stream(spark, *stream_source(spark, data_dir, "score_requests")),
                                  load_scaler(spark, data_dir), load_detectors(spark, data_dir),
                                  os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return read_scored(spark, os.path.join(folder, "out"))


def start_verdict_counts(stream: DataFrame, scaler: Scaler, detectors: dict, out_dir: str,
                         checkpoint: str, available_now: bool = True):
    """Running (client_id, verdict) counts; each micro-batch rewrites the
    current totals."""
    scored = score_request_frame(first_arrivals(stream), scaler, detectors)
    counts = count_verdicts(verdicts(scored))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, newest_only=True)


def stream_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "verdict-stream")
    query = start_verdict_counts(read_request_stream(spark, *stream_source(spark, data_dir, "score_requests")),
                                 load_scaler(spark, data_dir), load_detectors(spark, data_dir),
                                 os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return read_latest_counts(spark, os.path.join(folder, "out"))
