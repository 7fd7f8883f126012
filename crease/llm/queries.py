"""The operators applied to whole tables: each function takes a SparkSession and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, filter_audit, language, licenses, packing, recurrent, repeats, search, sharding, simhash, toxicity
from crease.llm.common import fold
from crease.sources.tables import read_table

FOLDS = 4
HELD_OUT = 2  # fold whose labels no classifier sees
SHARDS = 24


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """Toxicity grammar fitted to the labelled texts of ``docs`` outside the held-out fold."""
    seen = labels.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", "toxic")
    return toxicity.fit(docs.select("doc_id", "text").join(seen, "doc_id"))


def learned_languages(docs: DataFrame) -> language.Centroids:
    """Language centroids fitted to the texts of ``docs`` outside the held-out fold."""
    return language.fit(docs.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", "text", "lang"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    cut = packing.pieces(read_table(spark, base_dir, "documents"), tokenizer_path())
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packing.pack(cut).select(*columns)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document; shards differ by one row at most."""
    placed = sharding.assign(read_table(spark, base_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents").select("doc_id", "text"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    grammar = learned_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = toxicity.score_documents(docs, grammar)
    return scored.select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, base_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), learned_languages(docs))
    return found.select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "is_rejected",
    )


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product with each fiftieth vector, in integer weights."""
    vectors = search.quantized(read_table(spark, base_dir, "embeddings"))
    found = search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model trained on four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    model = recurrent.fit(docs.where(~held_out))
    return recurrent.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order, with the good and toxic documents lost."""
    verdicts = filter_audit.text_verdicts(read_table(spark, base_dir, "documents"))
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {
        "A": F.col("is_short"),
        "B": F.col("is_repetitive"),
        "C": F.col("is_shouting"),
        "D": F.col("has_markup"),
        "E": F.col("is_copy"),
    }
    outcomes = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return filter_audit.audit(verdicts.join(labels, "doc_id", "left"), F.coalesce("lang", F.lit("")), filters, outcomes)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    left = repeats.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
