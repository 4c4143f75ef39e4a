"""Synthetic neighbours and the split-first training set against plain computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from flowsentry.plans import synthesis


def points(spark, sizes: dict, width: int = 3):
    rng = np.random.default_rng(4)
    rows = [(f"{label}.csv", i + 2, label, rng.normal(size=width).astype("float32").tolist())
            for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, label STRING, features ARRAY<FLOAT>")


def test_generated_attacks_can_be_told_apart(spark, sf001, odd_dir):
    found = synthesis.realism_score(spark, sf001).head()
    assert found["real_rows"] == found["generated_rows"] > 500 and 0 < found["realism"] < 0.68
    assert tuple(synthesis.realism_score(spark, odd_dir).head()) == (0, 0, None, None, None)
