"""Inputs that are valid but unusual: part-file tables, odd JSON text, uneven class sizes."""

from __future__ import annotations

import os
import shutil
from fractions import Fraction

from flowsentry.operators.sampling import largest_remainder_quotas
from flowsentry.plans.requests import verdict_summary
from flowsentry.sources.requests import parse_json_body
from flowsentry.streaming.requests import stream_verdict_counts


def test_streams_read_a_table_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "score_requests.parquet")).repartition(3).write.parquet(
        str(tmp_path / "score_requests.parquet"))
    for name in ("scaler_params", "detector_weights"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    streamed, batch = stream_verdict_counts(spark, str(tmp_path)), verdict_summary(spark, sf0001)
    assert streamed.count() and sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_half_a_surrogate_pair_is_replaced():
    status, records = parse_json_body('{"a\\ud800": "\\ud800x"}')  # made up for the test
    assert (status, records) == ("ok", [(["a?"], ["?x"])])


def test_no_class_gets_more_than_one_row_over_its_share(spark):
    counts = spark.createDataFrame([("a", 499), ("b", 2)], "label STRING, n BIGINT")
    assert sorted(map(tuple, largest_remainder_quotas(counts, 101, Fraction("0.2")).collect())) == [("a", 100), ("b", 1)]
