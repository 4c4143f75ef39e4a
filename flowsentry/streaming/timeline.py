"""An hourly timeline of flagged flows, kept while uploads arrive.

State holds the id of every uploaded row, so that a row delivered again in any later
micro-batch adds nothing, and one pair of counts for each hour. Hours are never closed:
a row counts in the hour it was captured, however late it comes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.numeric import sigmoid
from flowsentry.operators import detect, features
from flowsentry.schema import ID_COLUMNS
from flowsentry.session import run_folder
from flowsentry.sources.params import LinearDetector, Scaler, load_detectors, load_scaler
from flowsentry.sources.tables import read_table, stream_source
from flowsentry.streaming.batches import write_batch_once
from flowsentry.streaming.requests import read_latest_counts
from flowsentry.streaming.windows import read_upload_stream


def hourly_flags(uploads: DataFrame, scaler: Scaler, detector: LinearDetector) -> DataFrame:
    """(hour_start, flows, flagged, flagged_share) for each UTC hour with flows."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("captured_at") / 3600) * 3600)
    aligned = uploads.dropDuplicates(list(ID_COLUMNS)).select(hour.alias("hour_start"), *features.aligned_z(uploads, scaler))
    flagged = aligned.select("hour_start", detect.flag(sigmoid(detect.row_logit(detector))).alias("flag"))
    counts = flagged.groupBy("hour_start").agg(F.count(F.lit(1)).alias("flows"), F.sum("flag").alias("flagged"))
    return counts.withColumn("flagged_share", F.col("flagged") / F.col("flows"))


def start_timeline(stream: DataFrame, scaler: Scaler, detector: LinearDetector, out_dir: str, checkpoint: str):
    """Start the timeline; each micro-batch writes the current totals."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    return hourly_flags(stream, scaler, detector).writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline after all of traffic_to_score has arrived."""
    folder = run_folder(spark, "timeline-stream")
    source, pattern = stream_source(spark, data_dir, "traffic_to_score")
    stream = read_upload_stream(spark, source, read_table(spark, data_dir, "traffic_to_score").schema, pattern)
    start_timeline(stream, load_scaler(spark, data_dir), load_detectors(spark, data_dir)[("robust", "tabular")],
                   os.path.join(folder, "out"), os.path.join(folder, "checkpoint")).awaitTermination()
    return read_latest_counts(spark, os.path.join(folder, "out"))
