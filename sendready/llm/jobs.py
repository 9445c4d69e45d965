"""Jobs over a data set folder: each reads its whole tables and returns one row per item.

Where an operator returns texts, spans or ids, the job condenses them to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendready.llm import (bpe, byte_repeats, line_dedup, mixing, nearest, secret_scan, simhash, telling_terms, toxicity,
                           tree_bpe, url_rules, whitening, winnowing)
from sendready.llm.whole_vectors import whole_vectors
from sendready.llm.words import text_or_empty, word_count
from sendready.session import run_dir

#: Rules kept by hand: domain and path prefix, with the verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, sources weighing 5, 2, 1 in turn."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mixing.mix_sources(docs).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL.  The labelled documents teach which texts are of low
    quality or toxic; pages that show such text teach the mined rules what to block, and a fifth
    of the URLs checks them."""
    pages, labels = read(spark, sf_dir, "pages"), read(spark, sf_dir, "labels")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    # A merge join at every size: labels grow with the documents and do not fit each worker for ever.
    taught = labels.where(~held_out(F.col("doc_id"))).select("doc_id", bad.alias("label")).hint("merge")
    known = read(spark, sf_dir, "documents").select("doc_id", "text").join(taught, "doc_id").select("text", "label")
    shown = pages.select("url", telling_terms.html_text(F.col("html")).alias("text"))
    labelled = telling_terms.carry_label(shown, known).withColumnRenamed("label", "block").checkpoint()
    checks = held_out(F.col("url"))
    return url_rules.judge_urls(pages.select("page_id", "url"), labelled.where(~checks), URL_RULES, labelled.where(checks))


def held_out(key: Column) -> Column:
    """A fifth of the documents or URLs, by a checksum of their key, that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every distinct text, learned from the labels of documents that are not held out."""
    return toxicity.score_texts(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scores = toxicity_scores(docs, read(spark, sf_dir, "labels"))
    return (docs.select("doc_id", toxicity.text_key(F.col("text")).alias("key")).join(scores.hint("merge"), "key")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and the places of all findings."""
    found = secret_scan.find_secrets(read(spark, sf_dir, "documents"), run_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["place"] < 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line up to a few words."""
    return line_dedup.repeated_lines(read(spark, sf_dir, "documents"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bpe.encode_texts(read(spark, sf_dir, "documents"), ranks, SPECIAL_TOKENS)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, and its text with the last half replaced by the start of the
    next document, to show how far a fingerprint follows an edit."""
    docs = winnowing.with_next_document(read(spark, sf_dir, "documents"))
    n, text = F.char_length("text"), F.col("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left(text, n - half), F.left("next_text", half))
    prints = (docs.select("doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
              .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                      winnowing.fingerprint(text).alias("own"), winnowing.fingerprint(F.col("edited")).alias("changed"),
                      winnowing.fingerprint(F.col("next_text")).alias("next")))
    own, changed, following = F.col("own"), F.col("changed"), F.col("next")
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", F.sha2(F.array_join("own", ","), 256).alias("fingerprint"),
        F.sha2(F.array_join("changed", ","), 256).alias("edited_fingerprint"),
        winnowing.likeness(own, changed).alias("near_edited"), winnowing.likeness(own, following).alias("near_next"))


def remove_byte_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    cut = byte_repeats.remove_repeats(read(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "copies")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicate_groups(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_by_halves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the bytes they stand for."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = tree_bpe.encode_texts(read(spark, sf_dir, "documents"), ranks)
    return coded.select("doc_id", tree_bpe.token_count(F.col("tokens")).alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four most telling whitened components of every vector."""
    return whitening.whiten_vectors(whole_vectors(read(spark, sf_dir, "embeddings")), n_components=4)
