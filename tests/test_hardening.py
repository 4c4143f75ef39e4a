"""Training passes, drift, the timeline stream and min-max scaling against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators.drift import feature_drift
from flowsentry.plans import traffic
from flowsentry.sources.params import load_detectors, load_scaler
from flowsentry.streaming import timeline


def test_drift_of_small_columns(spark):
    reference = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (4.0, 1.0)], "a DOUBLE, b DOUBLE")
    upload = spark.createDataFrame([(3.0, None), (4.0, None)], "a DOUBLE, b DOUBLE")
    found = {r["feature"]: tuple(r)[1:] for r in feature_drift(reference, upload, {"a": "A", "b": "B"}).collect()}
    assert found == {"A": (4, 2, 0.0, 0.5), "B": (4, 0, 1.0, None)}
    none = {r["feature"]: tuple(r)[1:] for r in feature_drift(reference, upload.limit(0), {"a": "A"}).collect()}
    assert none == {"A": (4, 0, None, None)}


def test_timeline_stream_equals_its_batch_form(spark, sf0001):
    streamed = timeline.stream_attack_timeline(spark, sf0001)
    batch = timeline.hourly_flags(traffic.distinct_uploads(spark, sf0001), load_scaler(spark, sf0001),
                                  load_detectors(spark, sf0001)[("robust", "tabular")])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.agg(F.sum("flows")).head()[0] == traffic.distinct_uploads(spark, sf0001).count()
