"""Name the attack class of each flow with a trained network."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.hashing import key, row_identity
from flowsentry.operators.network import fit_network
from flowsentry.plans.training import split_rows
from flowsentry.schema import BENIGN, DEFAULT_SEED, ID_COLUMNS, LABEL
from flowsentry.session import materialize, run_folder
from flowsentry.sources.params import collect_bounded

TASK_ROWS = 500_000


def classify_attacks(spark: SparkSession, data_dir: str, rounds: int = 18, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Class, confidence and attack probability of every test flow.

    The network has hidden layers of twice and once as many units as there are features. A class
    weighs more the rarer it is, by the square root. ``out_dir`` gets the network under
    ``network`` and the losses of each round under ``history``."""
    rows, scaler = split_rows(spark, data_dir)
    rows = materialize(rows.select(*ID_COLUMNS, LABEL, "split", "x"))
    counts = {r[LABEL]: r["n"] for r in collect_bounded(
        rows.where("split = 'train'").groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")))}  # one output unit each
    classes = sorted(counts)
    places = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], f"{LABEL} STRING, y INT")
    known = rows.where("split <> 'test'").join(F.broadcast(places), LABEL).withColumn("order", key(seed, "rounds", row_identity(*ID_COLUMNS)))
    tasks = math.ceil(max(sum(counts.values()), 1) / TASK_ROWS)
    data = materialize(known.select("split", "y", "x", "order").repartition(tasks, "order").sortWithinPartitions("order"))
    weights = [math.sqrt(max(counts.values()) / counts[c]) for c in classes]
    network, history = fit_network(data, list(scaler.features), classes, weights, [2 * len(scaler.features), len(scaler.features)], rounds, seed=seed)
    target = out_dir or run_folder(spark, "attack-classes")
    network.save(spark, os.path.join(target, "network"))
    spark.createDataFrame([(h["epoch"], h["train_loss"], h["validation_loss"]) for h in history],
                          "epoch INT, train_loss DOUBLE, validation_loss DOUBLE").coalesce(1).write.parquet(os.path.join(target, "history"))
    found = rows.where("split = 'test'").select(*ID_COLUMNS, LABEL, network.score(F.col("x"), BENIGN).alias("found"))
    return found.select(*ID_COLUMNS, LABEL, "found.*")
