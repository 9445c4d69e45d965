"""Find secrets in every version of every text, scanning each distinct text once per rule version.

Texts are addressed by their SHA-256.  A ledger folder keeps, for each text and rule version
already scanned, the spans that were found.  A run scans only pairs that the ledger lacks,
appends them in one committed write, and joins the ledger to all rows that hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.llm.words import text_or_empty


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has at least ``shortest`` characters.
    Changing a rule means raising ``version``; texts are then scanned again for it alone."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    version: int = 1
    any_case: bool = False
    #: Without one of these characters or words a text has no match; empty: always search.
    needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Listed in the order in which spans of equal start are reported.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, shortest=8, any_case=True, needs=(":", "=")),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16, needs=("AKIA",)),
    Rule("hex", r"[0-9a-f]{32,}", shortest=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", needs=("PRIVATE KEY",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", needs=("eyJ",)),
)

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:int,end:int>>"


def _scan(batches: Iterator[pd.DataFrame], rules: tuple[Rule, ...]) -> Iterator[pd.DataFrame]:
    compiled = {r.name: (r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules}
    for batch in batches:
        out = []
        for blob, text, wanted in zip(batch["blob"], batch["text"], batch["wanted"]):
            for name in wanted:
                rule, pattern = compiled[name]
                spans = []
                if not rule.needs or any(x in text for x in rule.needs):
                    spans = [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
                             if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
                out.append((blob, name, spans))
        yield pd.DataFrame(out, columns=["blob", "rule", "spans"])


def read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger's rows; none before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the distinct values of ``text`` for every rule version that the ledger lacks."""
    names = F.array(*[F.lit(r.name) for r in rules])
    blobs = (texts.select(text_or_empty(F.col("text")).alias("text"))
             .select(F.sha2("text", 256).alias("blob"), "text")
             .groupBy("blob").agg(F.any_value("text").alias("text")))
    seen = read_ledger(texts.sparkSession, ledger)
    if not seen.isEmpty():
        done = seen.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        blobs = (blobs.join(done, "blob", "left")
                 .withColumn("wanted", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
                 .where(F.size("wanted") > 0))
    else:
        blobs = blobs.withColumn("wanted", names)
    (blobs.select("blob", "text", "wanted").mapInPandas(lambda it: _scan(it, rules), LEDGER_SCHEMA)
     .write.mode("append").parquet(ledger))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings of every row of (doc_id, text): doc_id and ``spans``, an array of
    (start, kind, end, place of the kind in ``rules``) in order of start, then kind.  Offsets
    count code points, the end is exclusive.  Rows with a missing or empty text find nothing;
    repeated rows each get their own answer."""
    scan_unseen(docs, ledger, rules)
    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    kind = F.split_part("rule", F.lit("@"), F.lit(1))
    found = (read_ledger(docs.sparkSession, ledger)
             .where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
             .select("blob", "rule", F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                 F.col("s.start").alias("start"), place[F.col("rule")].alias("place"),
                 F.col("s.end").alias("end"), kind.alias("kind")))).alias("spans")))
    return (docs.select("doc_id", F.sha2(text_or_empty(F.col("text")), 256).alias("blob"))
            .join(found, "blob", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))
