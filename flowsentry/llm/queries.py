"""Jobs over the text tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import (exact_dedup, language, near_dedup, packing, phrases, pieces, quality_rules, quality_trees,
                            shard_tree, toxicity, warc, word_model)
from flowsentry.llm.samples import column, labelled_sample
from flowsentry.llm.storage import local_file, tokenizer_file
from flowsentry.session import run_folder
from flowsentry.sources.tables import read_table

SEQUENCE_TOKENS = 4096
LEAST_QUALITY = 0.3
TOXIC = 0.7


def fold(column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> quality_trees.Trees:
    """Quality trees fitted on at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    return quality_trees.fit_trees(quality_trees.document_statistics(column(sample, "text")),
                                   column(sample, "label").to_numpy(zero_copy_only=False).astype(float))


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> toxicity.ToxicWords:
    """Toxic word weights fitted on at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    return toxicity.fit_toxic_words(column(sample, "text"), column(sample, "label").to_numpy(zero_copy_only=False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth fold is held out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_model(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", quality_trees.quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; every third fold is held out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity_model(docs, labels.where(fold("doc_id", 3) != 1))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "found.score",
                         (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.offending")


def apply_quality_rules(spark: SparkSession, data_dir: str, max_rows: int = 4_000) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it; the rules' model is
    fitted on at most ``max_rows`` labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", max_rows)
    model = quality_rules.fit_ngram_model(column(sample, "text"),
                                          column(sample, "label").to_numpy(zero_copy_only=False).astype(float))
    return docs.select("doc_id", quality_rules.judge(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def identify_languages(spark: SparkSession, data_dir: str, max_rows: int = 1_000) -> DataFrame:
    """Language of every document; every fourth fold is held out of the training. The model is
    fitted on at most ``max_rows`` documents of each language, however rare it is."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = local_file(tokenizer_file("piece_bpe_32k.model"))
    sample = labelled_sample(docs, docs.where(fold("doc_id", 4) != 2), "lang", max_rows, each=True)
    model = language.fit_pieces(column(sample, "text"), column(sample, "label").to_pylist(), vocabulary)
    found = docs.select("doc_id", language.identify(F.col("text"), model, vocabulary).alias("found"))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words_each=3, percent=85)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads as revisits, and read them back."""
    folder = run_folder(spark, "warc")
    files = warc.write_archives(warc.with_revisits(read_table(spark, data_dir, "pages"), "page_id", "html"), folder)
    records = warc.read_archives(spark, folder, files, with_payload=False)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row for each part of a document."""
    tokens = packing.tokenize(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    packed = packing.sequences(packing.cut(tokens, SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    return packing.pieces(packed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again; digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.encode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every document with the copy of its text that stays."""
    marked = exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model fitted to six of seven folds."""
    blocks = word_model.encode_blocks(read_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
    words = word_model.count_words(blocks)
    pairs = word_model.count_pairs(blocks)
    model, known = word_model.fit_word_model(words, pairs)
    scored = word_model.score_blocks(blocks, words, pairs, model, known)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language among phrases that occur 100 times or more."""
    return phrases.top_phrases(read_table(spark, data_dir, "documents"), least=100, top=2000)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in 24 shards (two regions of three racks of four), and the shard it
    would have if one more came in a region of its own. Only the document's id decides."""
    tree = shard_tree.even_tree(regions=2, racks=3, shards=4)
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_tree.place(F.col("doc_id"), tree)["shard"].alias("shard"),
        shard_tree.place(F.col("doc_id"), shard_tree.with_new_region(tree))["shard"].alias("grown_shard"))
    return shard_tree.number_rows(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
