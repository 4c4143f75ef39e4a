"""Request parsing: JSON shapes, lenient CSV, retries and quarantine reasons.

Every request body here is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from flowsentry.plans.requests import quarantine_frame, request_records
from flowsentry.session import BATCH_BYTES
from flowsentry.sources import requests as rq


def test_json_shapes():
    assert rq.parse_json_body('{"Flow Duration": 5}')[0] == "ok"
    assert rq.parse_json_body('[{"a": 1}, {"b": 2}]')[0] == "ok"
    assert rq.parse_json_body("[]")[0] == "wrong_shape"
    assert rq.parse_json_body("38.0")[0] == "wrong_shape"
    assert rq.parse_json_body('[{"a": 1}, 3]')[0] == "wrong_shape"
    assert rq.parse_json_body('[{"a": 1}, {"b"')[0] == "invalid_json"
    assert rq.parse_json_body('{"a": NaN}')[0] == "invalid_json"


def test_nested_json_values_keep_their_numbers():
    _, ((keys, values),) = rq.parse_json_body('{"a": [1.50, {"b": [2e3, "x", null, true]}], "c": {"d": 0.10}}')
    assert dict(zip(keys, values)) == {"a": '[1.50, {"b": [2e3, "x", null, true]}]', "c": '{"d": 0.10}'}


def test_json_values_as_written_and_first_trimmed_key_wins():
    status, records = rq.parse_json_body('{" Flow Duration": 1.50, "Flow Duration": 7, "x": "n/a", "y": null, "z": 1e3}')
    assert status == "ok"
    keys, values = records[0]
    assert dict(zip(keys, values)) == {"Flow Duration": "1.50", "x": "n/a", "y": None, "z": "1e3"}


def requests_frame(spark, bodies):
    base = dt.datetime(2026, 3, 2)
    rows = [(i, f"client-{i % 2}", base + dt.timedelta(seconds=i), ctype, body)
            for i, (ctype, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id BIGINT, client_id STRING, received_at TIMESTAMP, "
                                       "content_type STRING, body STRING")


def test_lenient_csv(spark):
    body = ("Flow Duration, Destination Port,,Flow Duration,\r\n"
            "10, 80 ,x,99,\r\n"
            "\r\n"
            "1,2\n"
            "abc,Infinity,,5,\n"
            " 3.5 ,1e2,,,")
    got = rq.parse_csv_bodies(requests_frame(spark, [("text/csv", body)])).collect()
    records = {r["record_no"]: r["fields"] for r in got}
    assert records == {1: {"Flow Duration": 10.0, "Destination Port": 80.0},
                       2: {"Flow Duration": 0.0, "Destination Port": 0.0},
                       3: {"Flow Duration": 3.5, "Destination Port": 100.0}}


def test_quarantine_reasons(spark):
    bodies = [("application/json", "[]"), ("application/json", "{bad"), ("text/csv", "a,b\n1\n"),
              ("text/plain", "hi"), ("application/json", '{"a": 1}'), ("text/csv", "a,b\n1,2")]
    got = {r["request_id"]: r["reason"] for r in quarantine_frame(requests_frame(spark, bodies)).collect()}
    assert got == {0: "wrong_shape", 1: "invalid_json", 2: "no_rows", 3: "unsupported_type"}


def test_records_read_only_finite_numbers(spark):
    body = '[{"Flow Duration": "12.5", "Destination Port": "n/a", "Idle Min": "Infinity", "Idle Max": null}]'
    rec = request_records(requests_frame(spark, [("application/json", body)])).collect()[0]["values"]
    assert rec == {"Flow Duration": 12.5, "Destination Port": None, "Idle Min": None, "Idle Max": None}


def test_first_delivery_keeps_the_earliest_retry(spark):
    rows = [(7, "c", dt.datetime(2026, 3, 2, 0, 0, 9), "application/json", '{"a": 1}'),
            (7, "c", dt.datetime(2026, 3, 2, 0, 0, 1), "application/json", '{"a": 1}')]
    df = spark.createDataFrame(rows, "request_id BIGINT, client_id STRING, received_at TIMESTAMP, "
                                     "content_type STRING, body STRING")
    got = rq.first_delivery(df).collect()
    assert len(got) == 1 and got[0]["received_at"].second == 1


def test_parsed_records_are_held_in_small_batches():
    body = json.dumps([{f"feature {i}": i for i in range(60)}] * 20)
    bodies = [body] * 1000 + ["[]", None]
    batch = pa.RecordBatch.from_pydict({"request_id": list(range(1002)), "client_id": ["c"] * 1002, "body": bodies})
    found = list(rq._parse_batches(iter([batch])))
    assert max(len(part) for part in found) <= 20 * (rq.PARSED_CHARS // len(body) + 1)
    rows = [row for part in found for row in part.to_pylist()]
    assert [(r["request_id"], r["record_no"]) for r in rows[:-2]] == [(i, k) for i in range(1000) for k in range(1, 21)]
    assert [(r["request_id"], r["status"], r["keys"]) for r in rows[-2:]] == [(1000, "wrong_shape", None), (1001, "invalid_json", None)]


def test_bodies_are_read_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"request_id": list(range(1000)), "client_id": ["c"] * 1000, "body": ["[" + " " * 20_000] * 1000})
    tracemalloc.start()
    try:
        assert sum(len(part) for part in rq._parse_batches(iter([batch]))) == 1000
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_long_bodies_reach_python_in_small_batches(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def count_large(batches):
        for batch in batches:
            seen.add(int(batch.nbytes > 2 * BATCH_BYTES))
            yield pa.RecordBatch.from_pylist([], schema=rq.JSON_PARSE_TYPES)

    monkeypatch.setattr(rq, "_parse_batches", count_large)
    bodies = spark.range(0, 3000, 1, 1).select(F.col("id").alias("request_id"), F.lit("c").alias("client_id"), F.repeat(F.lit("x"), 10_000).alias("body"))
    assert rq.parse_json_bodies(bodies).count() == 0 and seen.value == 0
