"""Correlated synthetic rows and the critic's part of generator tuning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsentry.plans import synthesis
from flowsentry.sources.params import Scaler


SCALER = Scaler(("Flow Duration", "Idle Min"), (0.0, 0.0), (1.0, 1.0))
SCHEMA = "label STRING, flow_duration DOUBLE, idle_min DOUBLE"


def test_critic_pulls_shifted_attacks_back(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([("a", *map(float, v)) for v in rng.normal(size=(400, 2))], SCHEMA)
    shifted = rows.withColumn("flow_duration", F.col("flow_duration") + 3)
    critic = synthesis.fit_critic(rows.select(F.array("flow_duration", "idle_min").alias("x")), shifted, SCALER)
    assert critic.weights[0] < -0.3 and abs(critic.weights[1]) < 0.2
