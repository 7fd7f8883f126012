"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and returns the columns
of ``documents``; the last returns the packed pieces.  Between stages the
documents are stored in the shared folder, so no stage repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import decontamination, language, packing, simhash, toxicity
from crease.llm.common import keep_rows, stage
from crease.llm.queries import learned_languages, learned_toxicity, tokenizer_path
from crease.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    grammar = learned_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return keep_rows(docs, lambda rows: toxicity.score_documents(rows, grammar), "not is_toxic")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    model = learned_languages(docs)
    return keep_rows(docs, lambda rows: language.identify(rows, model), "not is_rejected")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document piece in sequences of 2048 tokens."""
    return packing.pack(packing.pieces(docs, tokenizer_path())).drop("salt")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
