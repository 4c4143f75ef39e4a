"""Synthetic attacks: fitted state, drawn classes and generated values against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from flowsentry.operators import profile
from flowsentry.sources.params import Scaler

SCALER = Scaler(("Flow Duration", "Idle Min"), (0.0, 0.0), (1.0, 1.0))


def test_quartiles_worked_out_by_hand(spark):
    data = spark.createDataFrame([(1.0, None, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (10.0, None, 5.0)],
                                 "a DOUBLE, b DOUBLE, c DOUBLE")
    found = {r["feature"]: (r["count"], r["q25"], r["q50"], r["q75"]) for r in profile.numeric_summary(data, ("a", "b", "c")).collect()}
    assert found == {"a": (4, 1.75, 2.5, 4.75), "b": (1, 7.0, 7.0, 7.0), "c": (4, 5.0, 5.0, 5.0)}
    for approximate in (False, True):
        empty = profile.numeric_summary(data.limit(0), ("a", "b"), approximate).collect()
        assert [(r["feature"], r["count"], r["mean"], r["q50"], r["max"]) for r in empty] == [(c, 0, None, None, None) for c in "ab"]
