"""Carry a yes-or-no label from labelled texts over to other texts, by the terms they contain.

A term is a word, a run of punctuation, or the mark of a word that is said over and over.  Each
is counted once per text.  Only terms that come with the label clearly more or less often than
chance explains carry weight: how much likelier a text with the label has them.  A text gets the
label when the weights of its terms outdo the label's rarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendready.llm.words import text_or_empty

#: A term's count must be so many standard deviations away from what chance gives.
MIN_DEVIATIONS = 5
MIN_TEXTS = 5
#: Up to so many weights are sent to all workers, which saves shuffling the other texts' terms.
SENT_WEIGHTS = 1_000_000
SAID_OVER = r"(?<!\S)(\S++)(?:\s++\1(?!\S)){3}"


def terms(text: Column) -> Column:
    """Distinct terms of a text; none for a missing one."""
    text = F.lower(text_or_empty(text))
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(r"\p{L}+|[^\p{L}\p{N}\s]+"), F.lit(0)),
                                     F.when(text.rlike(SAID_OVER), F.array(F.lit("said over"))).otherwise(F.array())))


def html_text(html: Column) -> Column:
    """What a page shows: no tags, scripts, styles or comments, and the common entities resolved."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def term_weights(labelled: DataFrame) -> tuple[DataFrame, float]:
    """Weights (term, weight) from (text, label boolean), and the log odds of the label itself."""
    n, yes = labelled.agg(F.count("label"), F.count_if("label")).first()
    no = n - yes
    found = (labelled.where(F.col("label").isNotNull()).select("label", F.explode(terms(F.col("text"))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.count_if("label").alias("yes")))
    share = yes / max(n, 1)
    spread = F.sqrt(F.col("n") * (share * (1 - share)) * (1 - F.col("n") / (n + 1)))
    weight = F.log((F.col("yes") + 0.5) / (yes + 1)) - F.log((F.col("n") - F.col("yes") + 0.5) / (no + 1))
    telling = (F.col("n") >= MIN_TEXTS) & (F.abs(F.col("yes") - F.col("n") * share) > MIN_DEVIATIONS * spread)
    return found.where(telling).select("term", weight.alias("weight")), math.log((yes + 0.5) / (no + 0.5))


def carry_label(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``texts`` with their ``text`` replaced by ``label``, learnt from (text, label)."""
    weights, odds = term_weights(labelled)
    weights = weights.checkpoint()
    if weights.count() <= SENT_WEIGHTS:
        weights = F.broadcast(weights)
    others = [c for c in texts.columns if c != "text"]
    rows = (texts.withColumn("_row", F.monotonically_increasing_id())
            .select("_row", *others, F.explode_outer(terms(F.col("text"))).alias("term")))
    return (rows.join(weights, "term", "left").groupBy("_row", *others)
            .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) + odds > 0).alias("label")).drop("_row"))
