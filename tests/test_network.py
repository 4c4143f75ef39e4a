"""Detectors with hidden layers, on a made-up set that no straight line divides."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators.network import Network, fit_network

CLASSES = ["BENIGN", "Scan"]


def rings(n: int, seed: int) -> list[tuple]:
    """Benign points near the centre, others around them; a tenth each for validation and test."""
    draw, rows = np.random.default_rng(seed), []
    for i in range(n):
        outer, angle = int(i % 3 == 0), draw.uniform(0, 2 * np.pi)
        radius = draw.normal(2.0 if outer else 0.7, 0.15)
        rows.append((("validation", "test")[i % 10] if i % 10 < 2 else "train", outer, [float(radius * np.cos(angle)), float(radius * np.sin(angle))]))
    return rows


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(rings(4000, 1), "split STRING, y INT, x ARRAY<DOUBLE>").coalesce(2).cache()


def accuracy(scored) -> float:
    return scored.agg(F.avg((F.col("predicted_label") == F.element_at(F.lit(CLASSES), F.col("y") + 1)).cast("double"))).head()[0]


def test_gradient_equals_differences_of_the_loss():
    draw = np.random.default_rng(3)
    network = Network.start(["a", "b", "c"], ["p", "q", "r"], [5, 4], seed=1)
    x, y, weight = draw.normal(size=(20, 3)), draw.integers(0, 3, 20), draw.uniform(1, 3, 20)

    def loss(values: np.ndarray) -> float:
        chance = network.activations(x, values)[-1][np.arange(20), y]
        return float(-(weight * np.log(chance)).sum() / weight.sum())

    found = network.gradient(x, y, weight, network.values)
    for at in range(0, len(found), 3):
        step = np.zeros(len(found))
        step[at] = 1e-6
        assert found[at] == pytest.approx((loss(network.values + step) - loss(network.values - step)) / 2e-6, abs=1e-6)


def test_held_out_rows_do_not_change_the_network(points):
    flipped = points.withColumn("y", F.when(F.col("split") == "train", F.col("y")).otherwise(1 - F.col("y")))
    first, second = (fit_network(data, ["a", "b"], CLASSES, [1.0, 1.0], [4], rounds=1)[0] for data in (points, flipped))
    assert first.values.tolist() == second.values.tolist()
    with pytest.raises(ValueError):
        fit_network(points.where("split <> 'train'"), ["a", "b"], CLASSES, [1.0, 1.0], [4], rounds=1)
