"""Detectors with hidden layers, trained in rounds over all tasks.

In each round every task starts from the same network, takes small back-propagation steps
through its own training rows, and hands on the result. The mean of all results, weighted by
rows, is the next network. Only the network, a few thousand numbers, moves between the tasks and the
driver, and rows never do. Sums are exact decimals, so the order in which tasks end changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 128


@dataclass(frozen=True)
class Network:
    """Probabilities of ``classes`` from ``inputs``; ``values`` holds all layers' weights and offsets."""

    inputs: list[str]
    classes: list[str]
    hidden: list[int]
    values: np.ndarray

    @staticmethod
    def start(inputs: list[str], classes: list[str], hidden: list[int], seed: int) -> "Network":
        draw, sizes = np.random.default_rng(seed), [len(inputs), *hidden, len(classes)]
        parts = [np.vstack([draw.normal(0, np.sqrt(2 / n), (n, m)), np.zeros((1, m))]) for n, m in zip(sizes, sizes[1:])]
        return Network(inputs, classes, hidden, np.concatenate([part.ravel() for part in parts]))

    def layers(self, values: np.ndarray) -> list[np.ndarray]:
        """Each layer's weights with its offsets as last row; views into ``values``."""
        sizes, found, at = [len(self.inputs), *self.hidden, len(self.classes)], [], 0
        for n, m in zip(sizes, sizes[1:]):
            found.append(values[at:at + (n + 1) * m].reshape(n + 1, m))
            at += (n + 1) * m
        return found

    def activations(self, x: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        """Inputs of every layer, and the class probabilities. Large inputs are compressed first."""
        steps, layers = [np.sign(x) * np.log1p(np.abs(x))], self.layers(values)
        for i, layer in enumerate(layers):
            out = steps[-1] @ layer[:-1] + layer[-1]
            steps.append(np.maximum(out, 0) if i + 1 < len(layers) else _shares(out))
        return steps

    def gradient(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Gradient of the mean weighted log loss, by back-propagation."""
        steps, layers, parts = self.activations(x, values), self.layers(values), []
        slope = steps[-1].copy()
        slope[np.arange(len(y)), y] -= 1
        slope *= (weight / weight.sum())[:, None]
        for layer, inputs in zip(reversed(layers), reversed(steps[:-1])):
            parts.append(np.concatenate([(inputs.T @ slope).ravel(), slope.sum(axis=0)]))
            slope = (slope @ layer[:-1].T) * (inputs > 0)
        return np.concatenate(parts[::-1])

    def score(self, x: Column, benign: str) -> Column:
        """Struct of the likeliest class, its probability, and that of all classes but ``benign``."""

        @F.arrow_udf("struct<predicted_label:string,confidence:double,attack_probability:double>")
        def judge(rows: pa.Array) -> pa.Array:
            chance = self.activations(_matrix(rows, len(self.inputs)), self.values)[-1]
            best = chance.argmax(axis=1)
            attack = 1 - chance[:, self.classes.index(benign)] if benign in self.classes else np.ones(len(best))
            return pa.StructArray.from_arrays([pa.array(self.classes, pa.string()).take(pa.array(best)),
                                               pa.array(chance[np.arange(len(best)), best]), pa.array(attack)],
                                              ["predicted_label", "confidence", "attack_probability"])

        return judge(x)

    def save(self, spark: SparkSession, path: str) -> None:
        doc = json.dumps({"inputs": self.inputs, "classes": self.classes, "hidden": self.hidden, "values": self.values.tolist()})
        spark.createDataFrame([(doc,)], "model STRING").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Network":
        doc = json.loads(spark.read.text(path).head()[0])
        return Network(doc["inputs"], doc["classes"], doc["hidden"], np.array(doc["values"]))


def _shares(out: np.ndarray) -> np.ndarray:
    shares = np.exp(out - out.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), width)


def train_round(data: DataFrame, network: Network, weights: list[float], rate: float) -> tuple[np.ndarray | None, dict[str, float]]:
    """The network after one round, and its mean loss per split before it.

    ``data`` has split, y (class number) and x. Only rows of the train split change the network."""
    weight_of, size = np.array(weights), len(network.values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, mean, spread, step = network.values.copy(), np.zeros(size), np.zeros(size), 0
        losses: dict[str, np.ndarray] = {"train": np.zeros(2), "validation": np.zeros(2)}
        for batch in batches:
            splits, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            x = _matrix(batch.column(2), len(network.inputs))
            loss = -np.log(network.activations(x, network.values)[-1][np.arange(len(y)), y] + 1e-300)
            for name, sums in losses.items():
                sums += [loss[splits == name].sum(), (splits == name).sum()]
            x, y = x[splits == "train"], y[splits == "train"]
            for at in range(0, len(y), BATCH_ROWS):
                part, step = slice(at, at + BATCH_ROWS), step + 1
                slope = network.gradient(x[part], y[part], weight_of[y[part]], values)
                mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
                values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        rows = losses["train"][1]
        total = np.concatenate([values * rows, losses["train"], losses["validation"]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["total"])

    entries = data.select("split", "y", "x").mapInArrow(learn, "total ARRAY<DOUBLE>").select(F.posexplode("total").alias("at", "value"))
    sums = entries.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,12)")).alias("value")).collect()
    total = np.zeros(size + 4)
    for row in sums:
        total[row["at"]] = float(row["value"])
    loss = {name: float(total[size + i] / total[size + i + 1]) for name, i in (("train", 0), ("validation", 2)) if total[size + i + 1]}
    return (total[:size] / total[size + 1] if "train" in loss else None), loss


def fit_network(data: DataFrame, inputs: list[str], classes: list[str], weights: list[float], hidden: list[int],
                rounds: int = 18, rate: float = 0.003, seed: int = 42) -> tuple[Network, list[dict]]:
    """Train on the train rows of ``data``; returns the network and both splits' loss after each round.

    Every round reads ``data``, so it should be a written table, its rows in random order."""
    network, history = Network.start(inputs, classes, hidden, seed), []
    for number in range(rounds + 1):
        values, loss = train_round(data, network, weights, rate * (1 - number / (rounds + 1)))
        if values is None:
            raise ValueError("no training rows")
        if number:
            history.append({"epoch": number, "train_loss": loss["train"], "validation_loss": loss.get("validation")})
        if number < rounds:
            network = Network(inputs, classes, hidden, values)
    return network, history
