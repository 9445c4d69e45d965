"""Judge URLs by a short list of hand-kept rules and, beyond it, by mined token combinations.

Labelled URLs become baskets of tokens, with one more item when the label says "block".
FP-growth finds frequent baskets; rules that point to "block" with enough support, confidence
and lift are kept.  Each rule is indexed under its rarest token, so a URL meets only rules
that share that token, and a rule fires when the URL has all its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendready.llm.words import ascii_lower

BLOCK_ITEM = "label=block"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule ``domain/path-prefix`` that fits, and its verdict; NULL without one.
    A rule fits its domain and all subdomains.  Equal lengths: the smaller rule."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """Distinct lower-case tokens: host labels and their hyphenated parts as ``h:``, path
    parts as ``p:``, names of query parameters as ``q:``."""
    def parts(text: Column, pattern: str, mark: str) -> Column:
        return F.transform(F.filter(F.split(text, pattern), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    query = F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(parts(url_host(url), r"[.\-]", "h:"),
                                     parts(ascii_lower(url_path(url)), r"[/.\-_]", "p:"),
                                     parts(ascii_lower(query), r"=[^&]*&?|&", "q:")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6,
               min_lift: float = 1.5, min_rows: int = 5) -> DataFrame:
    """Rules of (tokens array, anchor token, confidence, support) from (url, block boolean).

    A rule needs ``min_support`` of all labelled URLs, at least ``min_rows`` of them, and
    ``min_confidence``.  Its anchor is its rarest token.  No labelled URL: no rule."""
    baskets = (labelled.where(F.col("url").isNotNull())
               .select(url_tokens(F.col("url")).alias("items"), "block")
               .select(F.when(F.col("block"), F.array_append("items", F.lit(BLOCK_ITEM)))
                       .otherwise(F.col("items")).alias("items")).checkpoint())
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame(
            [], "tokens array<string>, anchor string, confidence double, support double")
    support = min(1.0, max(min_support, min_rows / total))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    single = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("token"), "freq"))
    rules = (model.associationRules
             .where((F.col("consequent")[0] == BLOCK_ITEM) & (F.col("lift") >= min_lift))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    return (rules.select("*", F.explode("tokens").alias("token")).join(single, "token")
            .groupBy("tokens", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
            .select("tokens", "anchor", "confidence", "support"))


def rules_that_hold(rules: DataFrame, labelled: DataFrame, min_confidence: float = 0.6,
                    min_deviations: float = 3) -> DataFrame:
    """The mined rules that also hold on labelled URLs (url, block) they were not mined from:
    with ``min_confidence`` there, and so many standard deviations above the share of blocked
    URLs that chance does not explain it."""
    labelled = labelled.where(F.col("url").isNotNull())
    share = labelled.agg(F.avg(F.col("block").cast("int"))).first()[0] or 0.0
    n, blocked = F.col("n"), F.col("blocked")
    held = (firing_rules(labelled, rules).groupBy("tokens").agg(F.count(F.lit(1)).alias("n"), F.count_if("block").alias("blocked"))
            .where((blocked >= min_confidence * n) & (blocked - n * share > min_deviations * F.sqrt(n * (share * (1 - share))))))
    return rules.join(held.select("tokens"), "tokens", "left_semi")


def firing_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` with each rule that fires on its ``url``."""
    tokens = urls.withColumn("have", url_tokens(F.col("url"))).select("*", F.explode("have").alias("anchor"))
    return tokens.join(rules, "anchor").where(F.size(F.array_except("tokens", "have")) == 0)


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` values on which a mined rule fires, with the best ``confidence``."""
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return firing_rules(distinct, rules).groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], held_out: DataFrame | None = None) -> DataFrame:
    """Per row of (page_id, url): page_id, host, path, rule, verdict and, where a mined rule
    decides, its ``confidence``.  A listed rule outranks mined ones; without either the URL is
    allowed.  Missing URLs and URLs without ``://`` have empty parts.  Mined rules that do not
    hold on the ``held_out`` labelled URLs, where given, are left out."""
    mined_rules = mine_rules(labelled).checkpoint()
    if held_out is not None:
        mined_rules = rules_that_hold(mined_rules, held_out).checkpoint()
    fired = blocked_urls(pages, mined_rules)
    host, path = F.col("host"), F.col("path")
    rule, verdict = listed_rule(host, path, rules)
    mined = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return (pages.select("page_id", "url").join(fired, "url", "left")
            .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"),
                    F.when(verdict.isNull(), F.col("confidence")).alias("confidence")))
