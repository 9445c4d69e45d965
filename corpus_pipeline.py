"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the data set; its result is written as Parquet and read again for the next one.  The columns of
the documents stay the same up to the last stage, which adds their tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendready.llm import bpe, jobs, line_dedup, mixing, simhash, toxicity
from sendready.llm.words import word_count
from sendready.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the model of the labelled ones finds toxic."""
    toxic = jobs.toxicity_scores(docs, jobs.read(spark, sf_dir, "labels")).where(F.col("score") >= 0.5)
    return docs.join(toxic.hint("merge"), toxicity.text_key(F.col("text")) == toxic["key"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one and bring the documents' length up to date."""
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the weights of the sources ask."""
    size = word_count(F.col("text"))
    mixed = mixing.mix_sources(docs.select("doc_id", "source", size.alias("size")))
    return mixing.take_copies(docs, mixed, size)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.withColumn("tokens", bpe.encoder(spark, ranks, jobs.SPECIAL_TOKENS)(F.col("text")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data set, each written to the shared folder."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
