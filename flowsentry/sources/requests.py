"""Scoring requests as received: retries, JSON bodies and lenient CSV bodies.

A request id counts once, by its earliest received row (a retry repeats the
id and body).  JSON bodies must be one object or a non-empty list of
objects; CSV bodies are read leniently.  Both give one row per record with a
``fields`` map from trimmed feature name to value.

CSV bodies are parsed entirely with built-in array functions inside the row.
JSON bodies go through a small Arrow-batched helper that runs Python's
strict JSON reader on each body: it keeps numbers exactly as written, keeps
key order so the first of two keys equal after trimming wins, and tells
malformed text from a well-formed body of the wrong shape, none of which
Spark's JSON functions guarantee.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.numeric import DECIMAL_PATTERN, finite_or_null, strip_edges
from flowsentry.session import cut_python_batches

JSON_TYPE = "application/json"
CSV_TYPE = "text/csv"


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received row (retries dropped).

    A hash aggregation with map-side combine; a client sending a third of
    all requests does not concentrate work, since the key is the request id."""
    first = F.min(F.struct("received_at", "client_id", "content_type", "body")).alias("r")
    return requests.groupBy("request_id").agg(first).select(
        "request_id", "r.received_at", "r.client_id", "r.content_type", "r.body")


class _Number(str):
    """A JSON number kept as the text it was written as."""


class _Object(list):
    """A JSON object as its (key, value) pairs in body order."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _encodable(text: str) -> str:
    """Valid JSON may escape half a surrogate pair, which UTF-8 cannot hold; it becomes ``?``."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return _encodable(value)
    return _as_json(value)


def _as_json(value) -> str:
    """A value as JSON text, its numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Object):
        return "{" + ", ".join(f"{json.dumps(k)}: {_as_json(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_as_json, value)) + "]"
    return json.dumps(value)


def parse_json_body(body: str | None) -> tuple[str, list[tuple[list[str], list[str | None]]]]:
    """('ok', records) or (reason, []) for one body; a record is (keys, values)."""
    if body is None:
        return "invalid_json", []
    try:
        doc = json.loads(body, object_pairs_hook=_Object, parse_float=_Number, parse_int=_Number,
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "invalid_json", []
    if isinstance(doc, _Object):
        items = [doc]
    elif isinstance(doc, list) and not isinstance(doc, _Object) and doc and all(isinstance(x, _Object) for x in doc):
        items = list(doc)
    else:
        return "wrong_shape", []
    records = []
    for item in items:
        keys: list[str] = []
        values: list[str | None] = []
        seen: set[str] = set()
        for k, v in item:
            name = _encodable(k.strip())
            if name in seen:
                continue
            seen.add(name)
            keys.append(name)
            values.append(_as_text(v))
        records.append((keys, values))
    return "ok", records


JSON_PARSE_SCHEMA = ("request_id BIGINT, client_id STRING, status STRING, record_no INT, "
                     "keys ARRAY<STRING>, vals ARRAY<STRING>")
JSON_PARSE_TYPES = pa.schema({"request_id": pa.int64(), "client_id": pa.string(), "status": pa.string(), "record_no": pa.int32(),
                              "keys": pa.list_(pa.string()), "vals": pa.list_(pa.string())})


PARSED_CHARS = 1 << 20  # of bodies whose records are held at once


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parsed records take many times the room of their text, so they are passed on in small batches."""
    for batch in batches:
        rows, chars = [], 0
        for row in zip(*batch.columns):
            rid, client, body = (value.as_py() for value in row)  # one body at a time
            status, records = parse_json_body(body)
            if status == "ok":
                rows += [(rid, client, status, no, keys, vals) for no, (keys, vals) in enumerate(records, start=1)]
            else:
                rows.append((rid, client, status, None, None, None))
            chars += len(body or "")
            if chars >= PARSED_CHARS:
                yield _as_batch(rows)
                rows, chars = [], 0
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), JSON_PARSE_TYPES.types)],
                                      schema=JSON_PARSE_TYPES)


def parse_json_bodies(requests: DataFrame) -> DataFrame:
    """(request_id, client_id, status, record_no, fields MAP<STRING,STRING>) for
    JSON requests.

    status is 'ok' for each record of an accepted body, or the reject reason
    ('invalid_json', 'wrong_shape') on a single row with no record."""
    cut_python_batches(requests.sparkSession)
    parsed = requests.select("request_id", "client_id", "body").mapInArrow(_parse_batches, JSON_PARSE_SCHEMA)
    return parsed.select("request_id", "client_id", "status", "record_no",
                         F.when(F.col("status") == "ok", F.map_from_arrays("keys", "vals")).alias("fields"))


def csv_cell_number(cell: Column) -> Column:
    """A finite decimal number, or 0 for anything else."""
    text = strip_edges(cell)
    return F.coalesce(finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))),
                      F.lit(0.0))


def parse_csv_bodies(requests: DataFrame) -> DataFrame:
    """(request_id, client_id, record_no, fields MAP<STRING,DOUBLE>) for CSV bodies.

    Lines end at a line feed (a trailing carriage return is removed); the
    first line is the header.  Names lose edge whitespace; empty names are
    skipped and a repeated name keeps its first column.  Blank lines and
    lines whose field count differs from the header's are skipped."""
    lines = F.transform(F.split(F.col("body"), "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))
    staged = requests.select("request_id", "client_id", lines.alias("lines"))
    header = F.transform(F.split(F.get(F.col("lines"), 0), ",", -1), strip_edges)
    staged = staged.select(
        "request_id", "client_id", header.alias("header"), F.size("lines").alias("n_lines"),
        F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(1))).alias("data"))
    width = F.size("header")
    names_idx = F.filter(
        F.sequence(F.lit(0), width - 1),
        lambda i: (F.get(F.col("header"), i) != "")
        & (F.array_position(F.col("header"), F.get(F.col("header"), i)) == i + 1))
    kept = F.filter(F.col("data"), lambda line: (strip_edges(line) != "")
                    & (F.size(F.split(line, ",", -1)) == width))
    exploded = staged.select("request_id", "client_id", "header", names_idx.alias("idx"),
                             F.posexplode(F.when(F.col("n_lines") >= 2, kept)).alias("pos", "line"))
    cells = F.split(F.col("line"), ",", -1)
    fields = F.map_from_arrays(
        F.transform(F.col("idx"), lambda i: F.get(F.col("header"), i)),
        F.transform(F.col("idx"), lambda i: csv_cell_number(F.get(cells, i))))
    return exploded.select("request_id", "client_id", (F.col("pos") + 1).cast("int").alias("record_no"),
                           fields.alias("fields"))


def csv_kept_line_counts(requests: DataFrame) -> DataFrame:
    """(request_id, client_id, kept): data lines parse_csv_bodies would keep."""
    lines = F.transform(F.split(F.col("body"), "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))
    staged = requests.select("request_id", "client_id", lines.alias("lines"))
    width = F.size(F.split(F.get(F.col("lines"), 0), ",", -1))
    data = F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(1)))
    kept = F.filter(data, lambda line: (strip_edges(line) != "") & (F.size(F.split(line, ",", -1)) == width))
    return staged.select("request_id", "client_id",
                         F.when(F.size("lines") >= 2, F.size(kept)).otherwise(0).alias("kept"))
