"""Scores of uploaded flow rows and their 10-row windows, kept up to date as rows arrive.

State is keyed by file and block of lines, so a file of any length is spread over many tasks.
A block keeps its distinct rows in line order. When rows arrive, it passes on the new ones, the
rows of every window that they change, and its first and last rows. The micro-batch then scores
just those: windows inside a block from the block's own rows, and windows across two or more
blocks from the rows at their ends. A late row so changes only the windows around it.

Each micro-batch writes the scores it found under its batch id. Readers take the newest score of
each window, which gives the result of a batch job over all rows that have arrived.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowsentry.functions.numeric import sigmoid
from flowsentry.operators import detect, features, ranking
from flowsentry.operators import windows as win
from flowsentry.plans.traffic import list_scores
from flowsentry.schema import ID_COLUMNS, WINDOW_LENGTH
from flowsentry.session import run_folder
from flowsentry.sources.params import Scaler, load_detectors, load_scaler
from flowsentry.sources.tables import stream_source
from flowsentry.streaming.batches import read_batches, write_batch_once

BLOCK_LINES = 2048


def read_upload_stream(spark: SparkSession, source_dir: str, schema, file_glob: str = "traffic_to_score*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def merge_lines(lines: np.ndarray, values: np.ndarray, new_lines: np.ndarray, new_values: np.ndarray,
                length: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """All distinct lines of a block in order, their values, and the rows to pass on.

    Those have their ``place`` in the block and tell whether they are ``fresh``, end a ``changed``
    window that lies inside the block, or stand near an ``edge`` of it."""
    new_lines, first = np.unique(new_lines, return_index=True)
    unseen = ~np.isin(new_lines, lines)
    lines, fresh = np.concatenate([lines, new_lines[unseen]]), np.arange(len(lines) + unseen.sum()) >= len(lines)
    order = np.argsort(lines)
    lines, values, fresh = lines[order], np.concatenate([values, new_values[first[unseen]]])[order], fresh[order]
    place, overlap = np.arange(len(lines)), length - 1

    def near(marks: np.ndarray, before: int, after: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[np.minimum(place + after + 1, len(marks))] > sums[np.maximum(place - before, 0)]

    changed = near(fresh, overlap, 0) & (place >= overlap)
    edge = (place < overlap) | (place >= len(lines) - overlap)
    marks = pd.DataFrame({"line_no": lines, "place": place, "fresh": fresh, "changed": changed, "edge": edge})
    return lines, values, marks[(near(changed, 0, overlap) | edge | fresh) & fresh.any()]


def changed_rows(aligned: DataFrame, columns: list[str], length: int, block_lines: int) -> DataFrame:
    """The rows that each block of lines passes on, from a stream of aligned rows."""
    kinds = [("source_file", T.StringType()), ("block", T.LongType()), ("line_no", T.LongType()), ("place", T.LongType()),
             *((name, T.BooleanType()) for name in ("fresh", "changed", "edge")), *((c, T.DoubleType()) for c in columns)]

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = [np.frombuffer(data, kind) for data, kind in zip(state.get, (np.int64, np.float64))] if state.exists else [
            np.zeros(0, np.int64), np.zeros(0)]
        new = pd.concat(parts)
        lines, values, marks = merge_lines(kept[0], kept[1].reshape(-1, len(columns)), new["line_no"].to_numpy(np.int64),
                                           new[columns].to_numpy(np.float64), length)
        state.update((lines.tobytes(), values.tobytes()))
        found = pd.DataFrame(values[marks["place"].to_numpy()], columns=columns)
        yield pd.concat([marks.reset_index(drop=True), found], axis=1).assign(source_file=key[0], block=key[1])[[k for k, _ in kinds]]

    blocks = aligned.withColumn("block", F.floor(F.col("line_no") / block_lines).cast("bigint"))
    return blocks.groupBy("source_file", "block").applyInPandasWithState(
        update, T.StructType([T.StructField(*k) for k in kinds]), "lines binary, values binary", "append", GroupStateTimeout.NoTimeout)


def score_changes(changes: DataFrame, edges: DataFrame, batch_id: int, detectors: dict, stage: str, length: int) -> DataFrame:
    """(source_file, line_no, row_probability, window_probability) of the new rows and changed windows.

    ``edges`` has the rows at the ends of all blocks so far, with the ``batch`` that passed them on."""
    detector = detectors[(stage, "sequence")]
    rows = changes.where("fresh").select(*ID_COLUMNS, sigmoid(detect.row_logit(detectors[(stage, "tabular")])).alias("row_probability"),
                                         F.lit(None).cast("double").alias("logit"))
    inside = detect.window_logit_columns(changes, detector, ["source_file", "block"], "place", length).where("changed")
    newest = F.max("batch").over(Window.partitionBy("source_file", "block"))
    touched = edges.join(changes.select("source_file").distinct(), "source_file", "left_semi")
    ends = ranking.file_positions(touched.withColumn("newest", newest).where("batch = newest"))
    # a window across blocks has changed if one of its rows was passed on in this batch
    recent = F.max("batch").over(win.frame("source_file", "position", length))
    ends = win.blocked(ends, "source_file", "position", length).withColumn("recent", recent).where("not _copy").drop("_block", "_copy")
    across = detect.window_logit_columns(ends, detector, "source_file", "position", length).where(
        (F.col("recent") == batch_id) & (F.col("place") < length - 1))
    windows = inside.select(*ID_COLUMNS, "logit").unionByName(across.select(*ID_COLUMNS, "logit"))
    return rows.unionByName(windows, allowMissingColumns=True).select(
        *ID_COLUMNS, "row_probability", sigmoid(F.col("logit")).alias("window_probability"), F.lit(batch_id).cast("bigint").alias("batch"))


def start_upload_stream(stream: DataFrame, scaler: Scaler, detectors: dict, out_dir: str, checkpoint: str, stage: str = "robust",
                        length: int = WINDOW_LENGTH, block_lines: int = BLOCK_LINES, available_now: bool = True):
    """Score uploaded rows as they arrive; ``out_dir`` gets the scores of each micro-batch.

    A line delivered again adds nothing. After a stop, the query resumes from ``checkpoint``."""
    aligned = stream.select(*ID_COLUMNS, *features.aligned_z(stream, scaler))
    changes_dir, edges_dir, scores_dir = (os.path.join(out_dir, name) for name in ("changes", "edges", "scores"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(batch, changes_dir, batch_id)
        changes = read_batches(spark, changes_dir, only=batch_id)
        write_batch_once(changes.where("edge").withColumn("batch", F.lit(batch_id).cast("bigint")), edges_dir, batch_id)
        write_batch_once(score_changes(changes, read_batches(spark, edges_dir), batch_id, detectors, stage, length), scores_dir, batch_id)

    writer = changed_rows(aligned, list(scaler.columns), length, block_lines).writeStream.foreachBatch(write_batch)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_window_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row and window scores of all lines that have arrived, with their positions in the file."""
    newest = F.max_by("window_probability", F.when(F.col("window_probability").isNotNull(), F.col("batch")))
    scores = read_batches(spark, os.path.join(out_dir, "scores")).groupBy(*ID_COLUMNS).agg(
        F.max("row_probability").alias("row_probability"), newest.alias("window_probability"))
    return list_scores(ranking.file_positions(scores))


def stream_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploads as a stream; the result is that of ``score_files``."""
    folder = run_folder(spark, "window-stream")
    schema = spark.read.parquet(os.path.join(data_dir, "traffic_to_score.parquet")).schema
    folder_in, pattern = stream_source(spark, data_dir, "traffic_to_score")
    out = os.path.join(folder, "out")
    start_upload_stream(read_upload_stream(spark, folder_in, schema, pattern), load_scaler(spark, data_dir),
                        load_detectors(spark, data_dir), out, os.path.join(folder, "checkpoint")).awaitTermination()
    return read_window_scores(spark, out)
