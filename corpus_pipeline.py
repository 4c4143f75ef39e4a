"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes what the one before it kept, and its decisions take effect: toxic and
low-quality documents go, copies and near copies leave one document each, and the rest is
packed. Every stage's result is written as Parquet in the cluster's shared folder and read
back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import exact_dedup, near_dedup, packing, quality_trees, toxicity
from flowsentry.llm.queries import LEAST_QUALITY, SEQUENCE_TOKENS, TOXIC, quality_model, toxicity_model
from flowsentry.llm.storage import tokenizer_file, written
from flowsentry.sources.tables import read_table

SCORE = "score of text"  # a name with spaces, which no column of the documents should have


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels, stays under the limit."""
    model = toxicity_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    scored = docs.withColumn(SCORE, toxicity.toxicity(F.col("text"), model)["score"])
    return scored.where(F.col(SCORE) < TOXIC).drop(SCORE)


def remove_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality trees, learned from the labels, take for good."""
    model = quality_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    scored = docs.withColumn(SCORE, quality_trees.quality_score(F.col("text"), model))
    return scored.where(F.col(SCORE) >= LEAST_QUALITY).drop(SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, A-Z and a-z taken as equal."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: their ids, and the parts of documents in them."""
    tokens = packing.tokenize(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    packed = packing.with_id_arrays(packing.sequences(packing.cut(tokens, SEQUENCE_TOKENS), SEQUENCE_TOKENS))
    return packed.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), "ids", "pieces")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
