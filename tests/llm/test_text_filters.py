"""Mixing, URL rules, toxicity and secrets against plain versions on rows made up here."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from sendready.llm import jobs, mixing, secret_scan, toxicity, url_rules

DOCS = "doc_id long, text string, source string"


def test_targets_share_the_whole_and_respect_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, None: 3000}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = mixing.source_targets(mixing.cycled_weights(table, (5, 2, 1))).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, total, target = set(sizes), sum(sizes.values()), {}
    while True:  # deal by weight, cut off at three times the size, deal the excess again
        free = total - sum(target.values())
        over = {s for s in left if free * weights[s] / sum(weights[x] for x in left) >= 3 * sizes[s]}
        if not over:
            target |= {s: free * weights[s] / sum(weights[x] for x in left) for s in left}
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= over
    assert {r.source: r.weight for r in rows} == weights
    assert {r.source: r.target for r in rows} == pytest.approx(target)
    assert sum(r.target for r in rows) == pytest.approx(total)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 3 + ["a", "b", None]), rng.choice([0, 5, 5, rng.randint(1, 300)])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[7], (None, "a", 4)], "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert sum(r.rows for r in got) == 3002
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size * r.rows for r in own) - own[0].target) <= 2 * max(r.size for r in own)
    assert all(0 <= r.copies <= 3 for r in got)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mix_of_no_or_empty_documents(spark):
    docs = spark.createDataFrame([(1, None, 0)], "doc_id long, source string, size long")
    assert mixing.mix_sources(docs).first().copies == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_urls_follow_listed_rules_then_mined_ones(spark):
    urls = ["https://Sub.Example.ORG/es/1?x=/a", "http://example.org/en/12#t", "x.org/es", None, "a://b://c/d", "http://org",
            "http://notorg/es/", "ftp://shop.pills.net/buy/now?id=3", "http://site.net/read"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(7, urls[7])], "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://w{i}.pills.net/buy/{i}", True) for i in range(8)]
                                     + [(f"http://w{i}.site.net/buy/{i}", False) for i in range(8)]
                                     + [(f"http://w{i}.pills.com/read/{i}", False) for i in range(9)] + [(None, True)],
                                     "url string, block boolean")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labelled, rules).collect()}
    assert [(got[i].host, got[i].path) for i in range(6)] == [
        ("sub.example.org", "/es/1"), ("example.org", "/en/12"), ("", ""), ("", ""), ("b:", "//c/d"), ("org", "")]
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", *[None] * 7]
    assert [got[i].verdict for i in range(9)] == ["block", "block", *["allow"] * 5, "block", "allow"]
    nothing = url_rules.judge_urls(pages, labelled.limit(0), rules)
    assert nothing.count() == 10 and {r.verdict for r in nothing.where("rule is null").collect()} == {"allow"}


def test_url_rules_learn_from_what_pages_show(spark, tmp_path):
    """Labels belong to documents; the pages of the same numbers have other texts."""
    rng = random.Random(5)

    def text(bad: bool) -> str:  # made-up words and a made-up insult
        words = ["".join(rng.choices("abdeilmnorst", k=3)) for _ in range(30)]
        return " ".join([*words, "zzfoul"] if bad else words)
    spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(800)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    pages = [(i, f"http://{'pills' if i % 7 == 0 else 'news'}.test/{i}", f"<p class='zzfoul'>{text(i % 7 == 0)}</p>") for i in range(800)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.judge_urls(spark, str(tmp_path)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(0, 800, 7)) and len(got) == 800


def test_mined_url_rules_must_hold_on_other_urls(spark):
    mined = spark.createDataFrame([(f"http://{h}.test/{i}", h != "good") for h in ("bad", "luck", "good", "fine") for i in range(9)
                                   if h != "fine"] + [(f"http://fine.test/{i}", False) for i in range(30)], "url string, block boolean")
    others = spark.createDataFrame([(f"http://{h}.test/{i}", h == "bad") for h in ("bad", "luck", "good") for i in range(10, 30)],
                                   "url string, block boolean")
    pages = spark.createDataFrame([(1, "http://bad.test/x"), (2, "http://luck.test/x")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, mined, {}, others).collect()} == {1: "block", 2: "allow"}


def toxicity_scores(docs, labels) -> dict:
    scores = toxicity.score_texts(docs, labels)
    keyed = docs.select("doc_id", "text", toxicity.text_key(F.col("text")).alias("key"))
    return {(r.doc_id, r.text): r.score for r in keyed.join(scores, "key", "left").collect()}


def test_toxicity_learns_insults_and_ignores_length(spark, monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(toxicity, "SENT_WORDS", 300)  # most words, insults among them, are looked up by the join

    def text(toxic: bool) -> str:
        """Random made-up words, with a few made-up insults if toxic."""
        words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 5))) for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Zzbad!", "zzfoul", "ZZROTTEN"]))
        return " ".join(words)
    rows = [(i, text(i % 5 == 0)) for i in range(3000)]
    odd = [(3000, None), (3001, ""), (3002, "12 !?"), (None, "zzfoul zzbad"), (2999, rows[2999][1]), (3003, "unseenword " * 50_000)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string")
    labels = [(i, int(i % 5 == 0)) for i in range(2500)] + [(3000, 0), (3002, None), (None, 1), (9999, 1)]
    scores = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert len(scores) == 3005 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[row] >= 0.5) == (row[0] % 5 == 0) for row in rows[2500:]) / 500 > 0.95
    assert scores[3000, None] == scores[3001, ""] == scores[3002, "12 !?"] < 0.5 <= scores[None, "zzfoul zzbad"]


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    docs, labels = spark.createDataFrame([(1, "any text")], "doc_id long, text string"), "doc_id long, toxic int"
    for known in ([], [(1, 0)], [(1, 1)]):
        assert toxicity_scores(docs, spark.createDataFrame(known, labels))[1, "any text"] < 0.5
    assert toxicity.score_texts(docs.limit(0), spark.createDataFrame([], labels)).count() == 0


def test_word_models_equal_plain_ones(spark):
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(["Ab", "cd,", "é", "x1y", "the", "the"], k=rng.randint(0, 12))), rng.randint(0, 1)) for _ in range(60)]
    got = {r.word: r for r in toxicity.count_words(spark.createDataFrame(rows, "text string, toxic int")).collect()}
    counts, before = ({}, {}), {}
    for text, toxic in rows:
        last = ""
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            counts[toxic][word] = counts[toxic].get(word, 0) + 1
            before.setdefault(word, set()).add(last)
            last = word
    assert {w: (r.ordinary, r.toxic) for w, r in got.items()} == {w: (counts[0].get(w, 0), counts[1].get(w, 0)) for w in before}
    assert all(abs(got[w].contexts - len(before[w])) <= 1 for w in before)

    def likelihood(word: str, label: int) -> float:
        size, both = sum(counts[label].values()), sum(map(sum, (c.values() for c in counts)))
        parts = {w: max(counts[label].get(w, 0) - 0.75, 0) + 0.1 * size / both * got[w].contexts for w in before}
        return parts[word] / sum(parts.values())
    ratios = toxicity.compare_models(spark.createDataFrame(list(got.values()))).collect()
    assert {r.word: r.ratio for r in ratios} == pytest.approx({w: math.log(likelihood(w, 1) / likelihood(w, 0)) for w in before})


#: Credentials made up for the tests.
SECRETS = ["password = 'hunter2hunter2'", "API-KEY: x", 'ApiKey":"abcdefgh12', "token=short", "AKIA" + "Q7" * 8, "AKIAQ",
           "deadbeef" * 4, "deadbeef" * 3, "é😀 secret:abcdefghi", "passwd=AKIA" + "B2" * 8, "\u017fecret=abcdefghijk"]


def plain_findings(text: str) -> list[tuple[int, int, int]]:
    found = []
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secrets_are_found_and_scanned_once(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(SECRETS + ["plain", "\n"], k=rng.randint(0, 9))) for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([(i % 140, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, blob string")
    ledger = str(tmp_path / "ledger")
    got = secret_scan.find_secrets(docs, ledger).collect()
    assert sorted((r.doc_id, [(s.start, s.place, s.end) for s in r.spans if s.place < 3]) for r in got) == sorted(
        (i % 140, plain_findings(t or "")) for i, t in enumerate(texts))
    scanned = secret_scan.read_ledger(spark, ledger)
    blobs = {hashlib.sha256((t or "").encode()).hexdigest() for t in texts}
    assert scanned.count() == len(blobs) * len(secret_scan.RULES)
    more = docs.limit(3).union(spark.createDataFrame([(999, "token=12345678", "x")], docs.schema))
    newer = (*secret_scan.RULES[:3], secret_scan.Rule("digits", r"\d{8}", version=2))
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(more, ledger, newer).collect()}
    assert [s.kind for s in found[999]] == ["assign", "digits"]
    again = secret_scan.read_ledger(spark, ledger)
    assert again.count() == again.distinct().count() == scanned.count() + 4 + len({r.text for r in docs.limit(3).collect()})
