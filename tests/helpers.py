"""Builders for small made-up inputs."""

from __future__ import annotations

from flowsentry.schema import FLOW_COLUMNS


def raw_flow_row(source_file: str, line_no: int, label, **cells) -> dict:
    """A raw export row with every flow cell '1' unless overridden."""
    row = {"source_file": source_file, "line_no": line_no}
    for c in FLOW_COLUMNS:
        row[c] = cells.get(c, "1")
    row["label"] = label
    return row


def raw_flow_frame(spark, rows: list[dict], columns: list[str] | None = None):
    columns = columns or ["source_file", "line_no", *FLOW_COLUMNS, "label"]
    schema = ", ".join(f"`{c}` {'BIGINT' if c == 'line_no' else 'STRING'}" for c in columns)
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)
