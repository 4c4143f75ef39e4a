"""Jobs over scoring requests: parse, quarantine, score and summarise.

Each request id is handled once (its earliest delivery).  Accepted records
are aligned to the saved scaler by exact trimmed feature name and scored
with the retrained row detector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.numeric import parse_number, safe_ratio
from flowsentry.operators import detect
from flowsentry.session import materialize
from flowsentry.sources import requests as rq
from flowsentry.sources.params import Scaler, load_detectors, load_scaler
from flowsentry.sources.tables import read_table


def delivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.first_delivery(read_table(spark, data_dir, "score_requests"))


def parsed_json(reqs: DataFrame) -> DataFrame:
    """The records of JSON requests, or one row with the reason where a body is not usable."""
    return rq.parse_json_bodies(reqs.filter(F.col("content_type") == rq.JSON_TYPE))


def parse_json_requests(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One row per record of every usable JSON request; rejected ones are written to quarantine."""
    parsed = materialize(parsed_json(delivered_requests(spark, data_dir)))
    materialize(rejected_json(parsed), quarantine_dir)
    return parsed.filter(F.col("status") == "ok").select("request_id", "record_no", "fields")


def parse_csv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = delivered_requests(spark, data_dir).filter(F.col("content_type") == rq.CSV_TYPE)
    return rq.parse_csv_bodies(reqs).select("request_id", "record_no", "fields")


def rejected_json(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != "ok").select(
        "request_id", "client_id", F.lit(rq.JSON_TYPE).alias("content_type"), F.col("status").alias("reason"))


def quarantine_frame(reqs: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rejected requests with their reason, from first deliveries.

    ``parsed`` may hold the parsed JSON bodies of ``reqs``, so that they are not parsed again.

    A CSV request is rejected when no data line survives; that is decided
    per request by counting kept lines inside its own row, so no join is
    needed and the same code runs on a stream."""
    json_bad = rejected_json(parsed_json(reqs) if parsed is None else parsed)
    csv_bad = rq.csv_kept_line_counts(reqs.filter(F.col("content_type") == rq.CSV_TYPE)) \
        .filter(F.col("kept") == 0) \
        .select("request_id", "client_id", F.lit(rq.CSV_TYPE).alias("content_type"),
                F.lit("no_rows").alias("reason"))
    other = reqs.filter(~F.col("content_type").isin(rq.JSON_TYPE, rq.CSV_TYPE) | F.col("content_type").isNull()) \
        .select("request_id", "client_id", "content_type", F.lit("unsupported_type").alias("reason"))
    return json_bad.unionByName(csv_bad).unionByName(other)


def quarantine_bad_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table: requests that cannot be scored, with the reason."""
    return materialize(quarantine_frame(delivered_requests(spark, data_dir)), out_dir)


def request_records(reqs: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """(request_id, record_no, client_id, values MAP<STRING,DOUBLE>) of accepted
    records; a value is null unless it reads as a finite number."""
    json_recs = (parsed_json(reqs) if parsed is None else parsed) \
        .filter(F.col("status") == "ok") \
        .select("request_id", "record_no", "client_id",
                F.transform_values("fields", lambda k, v: parse_number(v)).alias("values"))
    csv_recs = rq.parse_csv_bodies(reqs.filter(F.col("content_type") == rq.CSV_TYPE)) \
        .select("request_id", "record_no", "client_id", F.col("fields").alias("values"))
    return json_recs.unionByName(csv_recs)


def record_z(scaler: Scaler) -> list[Column]:
    """Model-feature z values of a record: (x - center) / scale for a finite value, else 0."""
    return [F.coalesce(scaler.z(i, F.col("values")[f]), F.lit(0.0)).alias(scaler.columns[i])
            for i, f in enumerate(scaler.features)]


def score_request_frame(reqs: DataFrame, scaler: Scaler, detectors: dict, stage: str = "robust",
                        parsed: DataFrame | None = None) -> DataFrame:
    records = request_records(reqs, parsed)
    aligned = records.select("request_id", "record_no", "client_id", *record_z(scaler))
    scored = detect.with_scores(aligned, detect.row_logit(detectors[(stage, "tabular")]))
    return scored.select("request_id", "record_no", "client_id",
                         F.bround("attack_probability", 6).alias("attack_probability"),
                         "predicted_binary_label")


def score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_request_frame(delivered_requests(spark, data_dir), load_scaler(spark, data_dir),
                               load_detectors(spark, data_dir))


def replay_score_requests(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Score every usable request once; rejected ones are written to quarantine."""
    reqs = delivered_requests(spark, data_dir)
    parsed = materialize(parsed_json(reqs))
    materialize(quarantine_frame(reqs, parsed), quarantine_dir)
    return score_request_frame(reqs, load_scaler(spark, data_dir), load_detectors(spark, data_dir), parsed=parsed)


def verdicts(scored: DataFrame) -> DataFrame:
    benign = F.col("predicted_binary_label") == 0
    confidence = F.when(benign, F.lit(1.0) - F.col("attack_probability")).otherwise(F.col("attack_probability"))
    return scored.select(
        "request_id", "record_no", "client_id",
        F.when(benign, "BENIGN").otherwise("ATTACK").alias("verdict"),
        confidence.alias("confidence"),
        F.format_string("%.2f%%", confidence * 100.0).alias("confidence_text"))


def verdict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts(score_deliveries(spark, data_dir)).drop("client_id")


def count_verdicts(verdict_rows: DataFrame) -> DataFrame:
    return verdict_rows.groupBy("client_id", "verdict").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_verdicts(verdicts(score_deliveries(spark, data_dir)))


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    scaler = load_scaler(spark, data_dir)
    records = request_records(delivered_requests(spark, data_dir))
    usable = [F.count_if(F.col("values")[f].isNotNull()).alias(f"u{i}") for i, f in enumerate(scaler.features)]
    agg = records.agg(F.count(F.lit(1)).alias("records"), *usable)
    long = agg.select("records", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"u{i}").alias("usable")) for i, f in enumerate(scaler.features)
    ])))
    return long.select("feature", F.col("records").cast("bigint").alias("records"),
                       F.col("usable").cast("bigint").alias("usable"),
                       (F.lit(1.0) - safe_ratio(F.col("usable").cast("double"), F.col("records"))).alias("filled_share")) \
        .withColumn("filled_share", F.when(F.col("records") == 0, 0.0).otherwise(F.col("filled_share")))
