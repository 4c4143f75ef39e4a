"""Saved training-run reports (report_files): metrics JSON, loss histories
and generator feedback, each a text file stored as one row per version.

Every file is parsed inside its own row with built-in functions; no file is
gathered to the driver.  JSON reports may hold the bare literal NaN, which
is read as null; a report that is then not one JSON object is unreadable
and skipped.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.numeric import DECIMAL_PATTERN, finite_or_null, strip_edges

METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "false_positive_rate", "false_negative_rate")
HISTORY_COLUMNS = ("tabular_train_loss", "sequence_train_loss", "tabular_validation_loss", "sequence_validation_loss")
FEEDBACK_COLUMNS = ("round_id", "detection_rate", "stealth_weight", "generator_loss")


def run_name(path: Column) -> Column:
    """The path segment after 'runs/'."""
    return F.regexp_extract(path, r"(?:^|/)runs/([^/]+)", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def newest_versions(reports: DataFrame) -> DataFrame:
    """The newest modified_at version of each path."""
    newest = F.max(F.struct("modified_at", "content")).alias("v")
    return reports.groupBy("path").agg(newest).select("path", "v.modified_at", "v.content")


def _reject_infinity(name: str) -> None:
    if name != "NaN":
        raise ValueError(f"{name} is no JSON value")


def parse_metrics(content: str | None) -> dict | None:
    """Stage, split and metrics of a report that is one JSON object, else None. A bare NaN is a null."""
    try:
        doc = json.loads(content or "", parse_constant=_reject_infinity, parse_int=float)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    texts = {name: doc[name] if isinstance(doc.get(name), str) else None for name in ("stage", "split")}
    return texts | {name: doc[name] if isinstance(doc.get(name), float) else None for name in METRIC_NAMES}


def metric_versions(reports: DataFrame) -> DataFrame:
    """Every readable '*_metrics.json' version: run, file_name, modified_at,
    stage, split and the seven metrics (null where absent, NaN or no number)."""
    kind = "struct<stage:string,split:string," + ",".join(f"{m}:double" for m in METRIC_NAMES) + ">"

    @F.arrow_udf(kind)
    def parsed(contents: pa.Array) -> pa.Array:
        fields = [("stage", pa.string()), ("split", pa.string()), *((m, pa.float64()) for m in METRIC_NAMES)]
        return pa.array([parse_metrics(content) for content in contents.to_pylist()], pa.struct(fields))

    files = reports.filter(F.col("path").endswith("_metrics.json"))
    readable = files.select("path", "modified_at", parsed("content").alias("doc")).filter(F.col("doc").isNotNull())
    return readable.select(
        run_name(F.col("path")).alias("run"), file_name(F.col("path")).alias("file_name"), "modified_at",
        "doc.stage", "doc.split", *[finite_or_null(F.col(f"doc.{m}")).alias(m) for m in METRIC_NAMES])


def csv_report_lines(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per non-empty data line of small CSV report files: path,
    modified_at, line_no (1-based among data lines) and the named columns as
    text (null where the header lacks the name or the line lacks the cell)."""
    lines = F.filter(F.transform(F.split(F.col("content"), "\n", -1),
                                 lambda x: F.regexp_replace(x, "\r$", "")),
                     lambda x: strip_edges(x) != "")
    staged = files.select("path", "modified_at", lines.alias("lines"))
    header = F.transform(F.split(F.get(F.col("lines"), 0), ",", -1), strip_edges)
    staged = staged.select("path", "modified_at", header.alias("header"),
                           F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1))).alias("data"),
                           F.size("lines").alias("n"))
    exploded = staged.select("path", "modified_at", "header",
                             F.posexplode(F.when(F.col("n") >= 2, F.col("data"))).alias("i", "line"))
    cells = F.split(F.col("line"), ",", -1)
    return exploded.select(
        "path", "modified_at", (F.col("i") + 1).cast("int").alias("line_no"),
        *[F.get(cells, F.array_position(F.col("header"), F.lit(c)).cast("int") - 1).alias(c) for c in columns])


def cell_number(cell: Column) -> Column:
    """A finite number, or null for an empty, 'nan' or non-numeric cell."""
    text = strip_edges(cell)
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))
