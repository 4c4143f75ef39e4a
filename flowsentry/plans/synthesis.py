"""Synthetic attack jobs: fit the class-conditional synthesizer, draw class
labels, generate attack rows and windows, measure the evasion objective,
tune the synthesizer against the frozen baseline detector, and evaluate
both saved detector stages on clean and generated attack sets.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.hashing import key, row_identity
from flowsentry.functions.numeric import sigmoid, softplus
from flowsentry.operators import correlated, detect, features, metrics, ranking, sampling, synth
from flowsentry.operators.train import LogisticDetector, fit_logistic
from flowsentry.plans.flows import STAGES, clean_table, scaled_clean
from flowsentry.schema import BENIGN, DEFAULT_SEED, ID_COLUMNS, LABEL, WINDOW_LENGTH
from flowsentry.session import materialize, run_folder
from flowsentry.sources.params import LinearDetector, Scaler, collect_bounded, load_detectors

CENTROID_WEIGHT = 0.15
BENIGN_WEIGHT = 0.05
START_STEALTH = 0.35
STEALTH_UP, STEALTH_DOWN = 0.08, 0.03
STEALTH_MIN, STEALTH_MAX = 0.10, 1.20
SYNTHETIC_MULTIPLIER = 0.75


def _attack_flows(spark: SparkSession, data_dir: str, reuse: bool = False) -> tuple[DataFrame, Scaler]:
    scaled, scaler = scaled_clean(spark, data_dir)
    attacks = scaled.filter(F.col(LABEL) != BENIGN)
    return (materialize(attacks) if reuse else attacks), scaler


def fit_synthesizer(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    attacks, scaler = _attack_flows(spark, data_dir)
    return materialize(synth.fit_synthesizer(attacks, scaler).to_frame(), state_dir)


def sample_attack_labels(spark: SparkSession, data_dir: str, n: int = 10_000,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    attacks = clean_table(spark, data_dir).filter(F.col(LABEL) != BENIGN)
    return synth.sample_labels(sampling.class_counts(attacks), n, seed)


def _labelled_rows(fitted: synth.Synthesizer, scaler: Scaler, shares: DataFrame, n: int, seed: int,
                   salt: str) -> DataFrame:
    labels = synth.sample_labels(shares, n, seed, salt=f"{salt}:labels")
    return synth.generate_rows(labels, fitted, scaler.columns, seed, salt=salt)


def generate_attack_rows(spark: SparkSession, data_dir: str, n: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """max(4, floor(0.75 x clean attack flows)) synthetic rows unless n is given."""
    attacks, scaler = _attack_flows(spark, data_dir, reuse=True)
    fitted = synth.fit_synthesizer(attacks, scaler)
    shares = sampling.class_counts(attacks)
    count = n if n is not None else max(4, math.floor(SYNTHETIC_MULTIPLIER * attacks.count()))
    rows = _labelled_rows(fitted, scaler, shares, count, seed, "rows")
    dictionary = features.label_dictionary(clean_table(spark, data_dir))
    coded = features.encode_labels(rows.drop("label_binary"), dictionary)
    return coded.select(F.col("draw_id").alias("row_id"), LABEL, "label_multiclass", "label_binary",
                        F.array(*[F.col(c).cast("float") for c in scaler.columns]).alias("features"))


def generate_correlated_attacks(spark: SparkSession, data_dir: str, n: int | None = None,
                                seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic attack rows whose features correlate as those of their class.

    max(4, floor(0.75 x clean attack flows)) rows unless n is given."""
    attacks, scaler = _attack_flows(spark, data_dir, reuse=True)
    fitted = correlated.fit_correlated(attacks, scaler.columns)
    count = n if n is not None else max(4, math.floor(SYNTHETIC_MULTIPLIER * attacks.count()))
    labels = synth.sample_labels(sampling.class_counts(attacks), count, seed, salt="correlated:labels")
    return correlated.generate_correlated(labels, fitted, seed).withColumnRenamed("draw_id", "row_id")


def attack_window_count(scaled: DataFrame, length: int = WINDOW_LENGTH) -> int:
    """Windows of length L within files whose last row is an attack."""
    positioned = ranking.file_positions(scaled.select("source_file", "line_no", "label_binary"))
    return positioned.filter((F.col("position") >= length - 1) & (F.col("label_binary") == 1)).count()


def generate_attack_windows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            length: int = WINDOW_LENGTH) -> DataFrame:
    scaled, scaler = scaled_clean(spark, data_dir, reuse=True)
    attacks = scaled.filter(F.col(LABEL) != BENIGN)
    fitted = synth.fit_synthesizer(attacks, scaler)
    shares = sampling.class_counts(attacks)
    n = max(2, attack_window_count(scaled, length))
    rows = _labelled_rows(fitted, scaler, shares, n * length, seed, "windows")
    windows = synth.cut_windows(rows, scaler.columns, length)
    dictionary = features.label_dictionary(clean_table(spark, data_dir))
    coded = features.encode_labels(windows, dictionary)
    return coded.select("window_id", "label_multiclass", F.lit(1).cast("tinyint").alias("label_binary"), "steps")


def realism_score(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How hard generated attacks are to tell from real ones: ln 2 for pure guessing, less when they differ.

    Each clean attack flow gets a generated twin of its class. Random forests judge them in two
    halves, each by the forest that was fitted on the other half. Without attack flows the losses are null."""
    schema = "real_rows BIGINT, generated_rows BIGINT, real_loss DOUBLE, fake_loss DOUBLE, realism DOUBLE"
    attacks, scaler = _attack_flows(spark, data_dir, reuse=True)
    if attacks.isEmpty():
        return spark.createDataFrame([(0, 0, None, None, None)], schema)
    real = attacks.withColumn("row_id", row_identity(*ID_COLUMNS))
    made = synth.generate_rows(real.select("row_id", LABEL), synth.fit_synthesizer(attacks, scaler), scaler.columns,
                               seed, id_col="row_id", salt="realism")
    keep = ["row_id", LABEL, *scaler.columns]
    both = real.select(*keep, F.lit(1.0).alias("real")).unionByName(made.select(*keep, F.lit(0.0).alias("real")))
    coded = features.encode_labels(both, features.label_dictionary(attacks)) \
        .withColumn("half", key(seed, "half", F.col("row_id")) % 2)
    inputs = VectorAssembler(inputCols=["label_multiclass", *scaler.columns], outputCol="inputs").transform(coded)
    data = materialize(inputs.select("half", "real", "inputs"))
    judged = []
    for half in (0, 1):
        others = data.filter(F.col("half") != half)
        if others.select("real").distinct().count() < 2:  # nothing to learn from: guess
            judged.append(data.filter(F.col("half") == half).select("real", F.lit(0.5).alias("p")))
            continue
        forest = RandomForestClassifier(labelCol="real", featuresCol="inputs", numTrees=30, maxDepth=8,
                                        minInstancesPerNode=3, seed=seed).fit(others)
        chance = vector_to_array("probability")[1]
        judged.append(forest.transform(data.filter(F.col("half") == half)).select(
            "real", (0.01 + 0.98 * chance).alias("p")))  # never quite certain, so losses stay finite
    is_real = F.col("real") == 1
    losses = judged[0].unionByName(judged[1]).agg(
        F.count_if(is_real).alias("real_rows"), F.count_if(~is_real).alias("generated_rows"),
        F.avg(F.when(is_real, -F.log("p"))).alias("real_loss"),
        F.avg(F.when(~is_real, -F.log(1 - F.col("p")))).alias("fake_loss"))
    return losses.withColumn("realism", (F.col("real_loss") + F.col("fake_loss")) / 2)


# ---- evasion objective and feedback ------------------------------------------

def class_feature_stats(scaled: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(label, column, n, mean, var_pop) of every model column per class."""
    long = scaled.select(LABEL, *columns).unpivot([LABEL], list(columns), "column", "z")
    return long.groupBy(LABEL, "column").agg(F.count("z").alias("n"), F.avg("z").alias("mean"),
                                            F.var_pop("z").alias("var"))


def evasion_objective(spark: SparkSession, data_dir: str, stealth: float = START_STEALTH) -> DataFrame:
    scaled, scaler = scaled_clean(spark, data_dir, reuse=True)
    cols = scaler.columns
    benign = F.col(LABEL) == BENIGN
    stats = class_feature_stats(scaled, cols).groupBy("column").agg(
        F.max(F.when(benign, F.col("mean"))).alias("benign"),
        F.sum(F.when(~benign, F.col("n") * F.col("mean"))).alias("attack_sum"),
        F.sum(F.when(~benign, F.col("n") * F.col("var"))).alias("attack_spread")).collect()
    detector = load_detectors(spark, data_dir)[("baseline", "tabular")]
    p = collect_bounded(scaled.filter(F.col(LABEL) != BENIGN).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(sigmoid(detect.row_logit(detector))).alias("p")), 1)[0]
    rows = int(p["rows"])
    schema = "rows BIGINT, centroid_term DOUBLE, benign_term DOUBLE, stealth_term DOUBLE, total DOUBLE"
    if rows == 0:
        return spark.createDataFrame([(0, None, None, None, None)], schema)
    centroid_term = CENTROID_WEIGHT * sum(r["attack_spread"] for r in stats) / (rows * len(cols))
    without_benign = any(r["benign"] is None for r in stats)
    benign_term = None if without_benign else BENIGN_WEIGHT * sum(
        (r["attack_sum"] / rows - r["benign"]) ** 2 for r in stats) / len(cols)
    stealth_term = stealth * float(p["p"])
    total = None if without_benign else centroid_term + benign_term + stealth_term
    return spark.createDataFrame([(rows, centroid_term, benign_term, stealth_term, total)], schema)


def next_stealth(stealth: float, detection_rate: float) -> float:
    if detection_rate > 0.80:
        return round(min(STEALTH_MAX, stealth + STEALTH_UP), 6)
    return round(max(STEALTH_MIN, stealth - STEALTH_DOWN), 6)


def fit_critic(real: DataFrame, batch: DataFrame, scaler: Scaler, epochs: int = 18) -> LogisticDetector:
    """A detector of real attacks (flag 1) among generated ones (flag 0), both kinds weighing the same.

    ``real`` holds the attacks' features as an array ``x``."""
    made = batch.select(F.array(*[F.col(c).cast("double") for c in scaler.columns]).alias("x"))
    both = materialize(real.select("x", F.lit(1).alias("label_binary")).unionByName(
        made.withColumn("label_binary", F.lit(0))).withColumn("split", F.lit("train")))
    sizes = {r["label_binary"]: r["count"] for r in both.groupBy("label_binary").count().collect()}
    return fit_logistic(both, list(scaler.features), sizes[0] / max(sizes.get(1, 0), 1), epochs)[0]


def feedback_step(batch: DataFrame, fitted: synth.Synthesizer, scaler: Scaler, detector: LinearDetector,
                  benign: list[float], stealth: float, learning_rate: float = 1.0,
                  critic: LogisticDetector | None = None) -> tuple[dict, synth.Synthesizer]:
    """Score one generated batch with the frozen detector, measure the
    objective, and move the offsets one gradient step to lower it.

    With a critic, the objective also holds the mean of -ln(chance that it takes a row for real)."""
    cols = scaler.columns
    k = len(cols)
    gaps = F.zip_with(F.array(*cols), "mean", lambda x, m: (x - m) * (x - m))
    real = critic.logit(F.array(*cols)) if critic else F.lit(None).cast("double")
    scored = batch.join(fitted.parameters.select(LABEL, "mean"), LABEL).select(
        LABEL, *cols, sigmoid(detect.row_logit(detector)).alias("p"), softplus(-real).alias("surprise"), sigmoid(-real).alias("doubt"),
        F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b).alias("gap"))
    per_class = materialize(scored.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("p"), F.sum(F.col("p") * (1 - F.col("p"))).alias("slope"),
        F.count_if(F.col("p") >= 0.5).alias("flagged"), F.sum("gap").alias("gap"),
        F.coalesce(F.sum("surprise"), F.lit(0.0)).alias("surprise"), F.coalesce(F.sum("doubt"), F.lit(0.0)).alias("doubt"),
        F.array(*[F.sum(c) for c in cols]).alias("x")))
    total = per_class.agg(*[F.sum(c).alias(c) for c in ("n", "p", "flagged", "gap", "surprise")],
                          F.array(*[F.sum(F.get("x", F.lit(j))) for j in range(k)]).alias("x")).head()
    n = total["n"]
    if not n:
        raise ValueError("empty generated batch")
    drift = [x / n - b for x, b in zip(total["x"], benign)]
    objective = (CENTROID_WEIGHT * total["gap"] / (n * k) + BENIGN_WEIGHT * sum(d * d for d in drift) / k
                 + stealth * total["p"] / n + total["surprise"] / n)
    pull = F.array(*[F.lit(BENIGN_WEIGHT * 2 * d / k) for d in drift])
    weights = F.array(*[F.lit(detector.weights.get(f, 0.0)) for f in scaler.features])
    realistic = F.array(*[F.lit(w) for w in (critic.weights if critic else [0.0] * k)])

    def step(offset: Column, j: Column) -> Column:
        gradient = (CENTROID_WEIGHT * 2 / k * (F.get("x", j) - F.col("n") * F.get("mean", j))
                    + F.get(pull, j) * F.col("n") + stealth * F.col("slope") * F.get(weights, j)
                    - F.col("doubt") * F.get(realistic, j)) / n
        return offset - F.coalesce(learning_rate * gradient, F.lit(0.0))  # a class without rows stays

    moved = fitted.parameters.join(per_class, LABEL, "left").select(
        LABEL, "mean", "std", F.transform("offset", step).alias("offset"))
    return ({"detection_rate": total["flagged"] / n, "generator_loss": objective, "realism_loss": total["surprise"] / n},
            synth.Synthesizer(fitted.features, materialize(moved)))


def feedback_rounds(spark: SparkSession, data_dir: str, rounds: int = 2, seed: int = DEFAULT_SEED,
                    out_dir: str | None = None, realistic: bool = False) -> DataFrame:
    """Tune the synthesizer against the saved baseline detector; with ``realistic`` also against
    a critic that is fitted anew in every round to tell generated attacks from real ones."""
    scaled, scaler = scaled_clean(spark, data_dir, reuse=True)
    fitted = synth.fit_synthesizer(scaled.filter(F.col(LABEL) != BENIGN), scaler)
    split = sampling.stratified_split(scaled.select("source_file", "line_no", LABEL, "label_binary"), seed)
    val_attacks = split.filter((F.col("split") == "validation") & (F.col("label_binary") == 1))
    shares = sampling.class_counts(val_attacks)
    if shares.isEmpty():
        shares = sampling.class_counts(scaled.filter(F.col(LABEL) != BENIGN))
    n = max(4, math.floor(SYNTHETIC_MULTIPLIER * val_attacks.count()))
    benign_row = collect_bounded(scaled.filter(F.col(LABEL) == BENIGN).agg(
        *[F.avg(c).alias(c) for c in scaler.columns]), 1)[0]
    benign = [float(benign_row[c] or 0.0) for c in scaler.columns]
    detector = load_detectors(spark, data_dir)[("baseline", "tabular")]
    real = materialize(scaled.filter(F.col(LABEL) != BENIGN).select(F.array(*scaler.columns).alias("x"))) if realistic else None
    return tune_synthesizer(spark, fitted, scaler, detector, shares, n, benign, rounds, seed,
                            out_dir or run_folder(spark, "feedback"), real)[0]


def realistic_feedback(spark: SparkSession, data_dir: str, rounds: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feedback rounds in which attacks must also pass for real ones; adds each round's ``realism_loss``."""
    return feedback_rounds(spark, data_dir, rounds, seed, realistic=True)


def tune_synthesizer(spark: SparkSession, fitted: synth.Synthesizer, scaler: Scaler, detector: LinearDetector,
                     shares: DataFrame, n: int, benign: list[float], rounds: int, seed: int,
                     target: str, real: DataFrame | None = None) -> tuple[DataFrame, synth.Synthesizer]:
    """Tune the synthesizer against a frozen row detector, ``n`` attacks a round, and against
    a critic when the ``real`` attacks are given.

    Returns one row per round and the tuned synthesizer; every round's batch and
    the tuned synthesizer are written under ``target``."""
    stealth = START_STEALTH
    history = []
    for round_id in range(1, rounds + 1):
        batch = _labelled_rows(fitted, scaler, shares, n, seed, f"round{round_id}")
        batch.withColumn("round_id", F.lit(round_id)).write.parquet(
            os.path.join(target, "batches", f"round_id={round_id}"))
        batch = spark.read.parquet(os.path.join(target, "batches", f"round_id={round_id}"))
        critic = fit_critic(real, batch, scaler) if real is not None else None
        result, fitted = feedback_step(batch, fitted, scaler, detector, benign, stealth, critic=critic)
        stealth = next_stealth(stealth, result["detection_rate"])
        history.append((round_id, result["detection_rate"], stealth, result["generator_loss"], result["realism_loss"]))
    fitted.to_frame().write.parquet(os.path.join(target, "synthesizer"))
    found = spark.createDataFrame(history, "round_id INT, detection_rate DOUBLE, stealth_weight DOUBLE, "
                                           "generator_loss DOUBLE, realism_loss DOUBLE")
    return (found if real is not None else found.drop("realism_loss")), fitted


# ---- evaluation grid ----------------------------------------------------------

def window_scores(df: DataFrame, detector: LinearDetector, groups: list[str], length: int) -> DataFrame:
    positioned = ranking.file_positions(df, groups)
    ends = detect.window_logit_columns(positioned, detector, groups, "position", length)
    return ends.withColumn("attack_probability", sigmoid(F.col("logit")))


def generated_window_scores(rows: DataFrame, detector: LinearDetector, length: int) -> DataFrame:
    """Window-detector probability of generated windows (runs of L rows by id).

    Each run is a sequence of its own, scored by the same sliding-window
    scorer as real files: the frame ending at the run's last row is the window."""
    runs = rows.withColumn("window_id", F.floor(F.col("draw_id") / length).cast("bigint")) \
        .withColumn("position", (F.col("draw_id") % length).cast("bigint"))
    ends = detect.window_logit_columns(runs, detector, "window_id", "position", length)
    return ends.select("window_id", sigmoid(F.col("logit")).alias("attack_probability"))


def evaluation_grid(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, length: int = WINDOW_LENGTH,
                    out_dir: str | None = None) -> DataFrame:
    scaled, scaler = scaled_clean(spark, data_dir, reuse=True)
    detectors = load_detectors(spark, data_dir)
    split = sampling.stratified_split(scaled, seed)
    held = materialize(split.filter(F.col("split").isin("validation", "test")))
    fitted = synth.fit_synthesizer(scaled.filter(F.col(LABEL) != BENIGN), scaler)
    shares = sampling.class_counts(scaled.filter(F.col(LABEL) != BENIGN))
    test_attack_rows = held.filter((F.col("split") == "test") & (F.col("label_binary") == 1)).count()
    parts = []
    for stage in STAGES:
        rows = detect.with_scores(held, detect.row_logit(detectors[(stage, "tabular")]))
        parts.append(rows.select(F.lit(stage).alias("stage"), F.concat("split", F.lit("_tabular")).alias("split"),
                                 "label_binary", "attack_probability"))
        wins = window_scores(held, detectors[(stage, "sequence")], ["split", "source_file"], length)
        parts.append(wins.select(F.lit(stage).alias("stage"), F.concat("split", F.lit("_sequence")).alias("split"),
                                 "label_binary", "attack_probability"))
    test_windows = window_scores(held.filter(F.col("split") == "test"), detectors[("robust", "sequence")],
                                 ["split", "source_file"], length)
    test_attack_windows = test_windows.filter(F.col("label_binary") == 1).count()
    adv_rows = materialize(_labelled_rows(fitted, scaler, shares, max(4, test_attack_rows), seed,
                                          "adversarial_rows"))
    adv_wrows = materialize(_labelled_rows(fitted, scaler, shares, max(2, test_attack_windows) * length,
                                           seed, "adversarial_windows"))
    for stage in STAGES:
        r = detect.with_scores(adv_rows, detect.row_logit(detectors[(stage, "tabular")]))
        parts.append(r.select(F.lit(stage).alias("stage"), F.lit("test_adversarial_tabular").alias("split"),
                              "label_binary", "attack_probability"))
        w = generated_window_scores(adv_wrows, detectors[(stage, "sequence")], length)
        parts.append(w.select(F.lit(stage).alias("stage"), F.lit("test_adversarial_sequence").alias("split"),
                              F.lit(1).cast("tinyint").alias("label_binary"), "attack_probability"))
    written = [materialize(p) for p in parts]
    scored = written[0]
    for p in written[1:]:
        scored = scored.unionByName(p)
    scored = scored.withColumn("predicted_binary_label", detect.flag(F.col("attack_probability")))
    grid = evaluate_sets(scored, out_dir or run_folder(spark, "evaluation"))
    return grid.drop("rows", "attack_rows")


def evaluate_sets(scored: DataFrame, target: str) -> DataFrame:
    """Size and metrics of every (stage, split) of scored rows; metrics, confusion
    matrices and classification reports are written under ``target``."""
    keys = ["stage", "split"]
    counts = metrics.confusion_counts(scored, keys)
    sizes = metrics.roc_auc(scored, keys).select(
        *keys, (F.col("positives") + F.col("negatives")).alias("rows"), F.col("positives").alias("attack_rows"), "roc_auc")
    grid = metrics.binary_metrics(counts, keys).join(sizes, on=keys, how="left")
    grid = grid.select("stage", "split", "rows", "attack_rows", "accuracy", "precision", "recall", "f1", "roc_auc",
                       "false_positive_rate", "false_negative_rate")
    grid = materialize(grid)
    grid.write.partitionBy("stage", "split").json(os.path.join(target, "metrics"))
    metrics.confusion_matrix(counts, keys).write.partitionBy("stage", "split").csv(
        os.path.join(target, "confusion_matrix"), header=True)
    metrics.classification_report(counts, keys).write.partitionBy("stage", "split").json(
        os.path.join(target, "classification_report"))
    return grid

