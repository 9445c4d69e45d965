"""Score texts for toxicity with two Kneser-Ney word models, one per label.

Each model discounts the counts of its words and falls back to backoff counts that both share:
how many different words stand before a word in the whole corpus.  A rare expression
thus says little about either label.  Along a text, the difference of the models' log-likelihoods
is averaged over all words and over the few most toxic ones, so length neither hides an insult nor
makes one; a logistic curve, fitted on labelled texts that the counts leave out, turns this
evidence into a score.

The counts are a table with a row for each word of the corpus.  Words frequent enough to be few
are sent to all workers; the others are looked up by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sendready.llm.row_keys import maybe_among
from sendready.llm.words import text_or_empty

DISCOUNT = 0.75
SHARED_WEIGHT = 0.1  # of the shared backoff counts; in proportion to a model's size, so a word neither has seen is neutral
#: Standard error of the number of different words before a word (few ones are counted almost exactly).
CONTEXT_ERROR = 0.15
#: A word is sent to all workers if it makes up one in so many words of the corpus; so there are never more of them.
SENT_WORDS = 2_000_000
#: Size of the table that tells workers which of the other words the models may know: 2**18 numbers of 64 bits.
KNOWN_WORDS = 1 << 18
TOP_WORDS = (1, 2, 3, 5)  # how many of a text's most toxic words are averaged
#: At most about so many labelled texts fit the logistic curve; the counts use all others.
CALIBRATION_TEXTS = 20_000


def text_key(text: Column) -> Column:
    """96 bits that tell texts apart; a missing text is an empty one."""
    return F.struct(F.xxhash64(text_or_empty(text)).alias("long"), F.hash(text_or_empty(text)).alias("short"))


def plain_words(text: Column) -> Column:
    """A text's runs of letters in lower case, with a space between them."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(text)), r"\P{L}+", " "))


def count_words(labelled: DataFrame) -> DataFrame:
    """``word``, how often it stands in ``ordinary`` and in ``toxic`` texts of (text, toxic 0 or 1), and
    ``contexts``: how many different words stand before it (the start of a text counts as one)."""
    words = F.split(plain_words(F.col("text")), " ")
    before = F.concat(F.array(F.lit("")), F.slice(words, F.lit(1), F.size(words) - 1))
    return (labelled.select("toxic", F.explode(F.arrays_zip(words.alias("word"), before.alias("before"))).alias("pair"))
            .where(F.col("pair.word") != "").groupBy("pair.word")
            .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"),
                 F.approx_count_distinct("pair.before", CONTEXT_ERROR).alias("contexts")))


def compare_models(counts: DataFrame) -> DataFrame:
    """``word``, ``ratio`` (log of how much likelier the toxic model finds it than the ordinary one)
    and ``frequent`` (whether it is one of at most SENT_WORDS words)."""
    ordinary, toxic = F.col("ordinary"), F.col("toxic")

    def discounted(count: Column) -> Column:
        return F.greatest(count - DISCOUNT, F.lit(0.0))
    sums = counts.agg(F.sum(ordinary).alias("ordinary"), F.sum(toxic).alias("toxic"), F.sum("contexts").alias("contexts"),
                      F.sum(discounted(ordinary)).alias("ordinary_kept"), F.sum(discounted(toxic)).alias("toxic_kept")).first()
    if not sums.ordinary or not sums.toxic:  # one label alone tells nothing
        return counts.select("word", F.lit(0.0).alias("ratio"), F.lit(False).alias("frequent"))

    def likelihood(count: Column, size: int, kept: float) -> Column:
        shared = SHARED_WEIGHT * size / (sums.ordinary + sums.toxic)
        return (discounted(count) + shared * F.col("contexts")) / (kept + shared * sums.contexts)
    ratio = F.log(likelihood(toxic, sums.toxic, sums.toxic_kept) / likelihood(ordinary, sums.ordinary, sums.ordinary_kept))
    return counts.select("word", ratio.alias("ratio"),
                         ((ordinary + toxic) * SENT_WORDS >= sums.ordinary + sums.toxic).alias("frequent"))


def _look_up_frequent(words: DataFrame):
    """A column function: plain words to their number, the sum and the highest ratios of the frequent
    ones, and the others that the models know.  A few unknown ones stay among these."""
    frequent = words.where("frequent").select("word", "ratio").toPandas()
    place = F.crc32("word")  # its last 18 bits choose the number, its first 6 the bit
    rare = (words.where(~F.col("frequent")).groupBy((place % KNOWN_WORDS).cast("int").alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(place, 26).cast("int"))).alias("bits"))
            .toPandas())
    known_words = np.zeros(KNOWN_WORDS, dtype=np.int64)
    known_words[rare["at"].to_numpy(dtype=int)] = rare["bits"].to_numpy(dtype=np.int64)
    shipped = words.sparkSession.sparkContext.broadcast((dict(zip(frequent["word"], frequent["ratio"])), known_words))

    def maybe_known(found: list[str]) -> Iterator[str]:
        places = np.fromiter((zlib.crc32(word.encode()) for word in found), dtype=np.int64, count=len(found))
        bits = shipped.value[1][places % KNOWN_WORDS] >> (places >> 26) & 1
        return compress(found, bits)

    @pandas_udf("n long, sum double, top array<double>, others string")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ratios = shipped.value[0]
        for texts in batches:
            rows = []
            for text in texts:
                found = text.split()
                known = np.fromiter(map(ratios.get, found, repeat(np.nan)), dtype=float, count=len(found))
                others = " ".join(maybe_known(list(compress(found, np.isnan(known)))))
                known = known[~np.isnan(known)]
                most = min(len(known), TOP_WORDS[-1])
                top = np.partition(known, len(known) - most)[len(known) - most:] if most else known
                rows.append((len(found), float(known.sum()), top, others))
            yield pd.DataFrame(rows, columns=["n", "sum", "top", "others"])
    return look_up


def text_evidence(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``key`` and ``evidence`` of every distinct text: mean ratio of all words, of the most toxic
    ones, and the log of the length; zeros for a text without words.  Words that are not in
    ``words`` have the ratio 0."""
    look_up = _look_up_frequent(words)
    seen = (docs.select(text_key(F.col("text")).alias("key"), look_up(plain_words(F.col("text"))).alias("found"))
            .groupBy("key").agg(F.any_value("found").alias("found")).select("key", "found.*").checkpoint())
    rare = (seen.where(F.col("others") != "").select("key", F.explode(F.split("others", " ")).alias("word"))
            .join(words.where(~F.col("frequent")).hint("merge"), "word")
            .groupBy("key").agg(F.sum("ratio").alias("rare_sum"), F.collect_list("ratio").alias("rare")))
    none = F.array().cast("array<double>")
    top = F.slice(F.sort_array(F.concat("top", F.coalesce("rare", none)), asc=False), 1, TOP_WORDS[-1])
    n = F.greatest("n", F.lit(1))

    def mean_of(k: int) -> Column:
        return F.aggregate(F.slice("top", 1, k), F.lit(0.0), lambda a, b: a + b) / F.least(n, F.lit(k))
    return (seen.join(rare.hint("merge"), "key", "left")
            .select("key", "n", (F.col("sum") + F.coalesce("rare_sum", F.lit(0.0))).alias("sum"), top.alias("top"))
            .select("key", F.array(F.col("sum") / n, *map(mean_of, TOP_WORDS), F.log(n.cast("double"))).alias("evidence")))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps on standardised evidence, with a ridge; ``rows`` weighs each line."""
    mean, scale = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(evidence)), (evidence - mean) / scale])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + np.eye(len(w)), x.T @ (rows * (toxic - p)) - w)
    slopes = w[1:] / scale
    return np.concatenate([[w[0] - slopes @ mean], slopes])


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``key`` (see ``text_key``) and ``score`` from 0 to 1 of every distinct text of (doc_id, text).

    ``labels`` has (doc_id, toxic 0 or 1); other labels and documents without one teach nothing.  Up
    to a fifth of the texts, chosen by hash, fits the curve, each once with the number of its rows;
    the counts use all others.  Rows that share a doc_id share its labels.  Missing
    and empty texts get the score of no evidence.  If one of the labels is missing, all scores
    are below 0.5."""
    docs = docs.select("doc_id", "text")
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    fold = F.pmod(text_key(F.col("text"))["long"], F.lit(1_000_000))
    held = int(1_000_000 * min(0.2, CALIBRATION_TEXTS / max(labels.count(), 1)))
    label_keys = labels.select(F.col("doc_id").alias("id"), "toxic", F.xxhash64("doc_id").alias("hash"))
    labelled = (maybe_among(docs.where(fold >= held).withColumn("hash", F.xxhash64("doc_id")), label_keys)
                .join(label_keys.select("id", "toxic").hint("merge"), F.col("doc_id") == F.col("id")))
    words = compare_models(count_words(labelled).checkpoint()).checkpoint()
    evidence = text_evidence(docs, words).checkpoint()

    sample = (docs.where(fold < held).select("doc_id", text_key(F.col("text")).alias("key"))
              .join(labels.hint("merge"), "doc_id").groupBy("key", "toxic").count()
              .join(evidence, "key").select("evidence", "toxic", "count").toPandas())
    weights = np.array([-1.0] + [0.0] * (len(TOP_WORDS) + 2))
    if sample["toxic"].nunique() == 2:
        weights = fit_curve(np.array(sample["evidence"].tolist()), sample["toxic"].to_numpy(float), sample["count"].to_numpy(float))
    z = sum((F.col("evidence")[i] * float(w) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    return evidence.select("key", (1 / (1 + F.exp(-z))).alias("score"))
