"""Tokens by halves, whitening and hard negatives against plain versions, on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendready.llm import hard_negatives, jobs, tree_bpe, whitening
from sendready.llm.whole_vectors import whole_vectors


@pytest.fixture(scope="module")
def ranks_file():
    pytest.importorskip("tiktoken")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole(ranks_file):
    """Encodes a text in one piece."""
    import tiktoken
    with open(ranks_file, "rb") as f:
        table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("whole", pat_str=tree_bpe.SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary


def odd_texts() -> list[str]:
    rng = random.Random(4)
    parts = ["word", " the", " ", "   ", "\n", "\n\n", "\t", ",", ". ", "'s", "'ll", "'", "<|endoftext|>", "é", "12", "你好", "😀",
             " it's", " ", "　", "\x1c", "\r\n", "aaaaaaa", "!!!!"]
    mixed = ["".join(rng.choices(parts, k=rng.choice([0, 1, 3, 20, 300]))) for _ in range(150)]
    return [*mixed, "a" * 999, " " * 777, "x" + " " * 500 + "y", "1" * 300 + "b" * 300, "don't" * 99, "ab'll" * 80]


def test_any_cut_gives_the_tokens_of_the_whole_text(ranks_file, whole):
    with open(ranks_file, "rb") as f:
        coder = tree_bpe.TreeCoder(f.read(), leaf=7)
    for text in odd_texts():
        tokens = coder.encode(text)
        assert tokens.tolist() == whole(text)
        assert coder.decode(tokens) == text.encode()


def test_encoded_documents(spark, tmp_path, ranks_file, whole):
    texts = [*odd_texts(), "one two, three. " * 20_000, None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "no id")], "doc_id long, text string")
    docs.withColumns({"tokens": F.lit(1), "decoded": F.lit(2)}).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.encode_by_halves(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = whole(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.encode_by_halves(spark, f"{tmp_path}/none").count() == 0


ODD_VECTORS = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [1.0]), (904, []), (905, [float("inf")] * 6)]


def test_whitening_equals_a_plain_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) / 3).astype(np.float32)
    x[100:250] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame([*rows, *ODD_VECTORS, rows[3]], "vec_id long, embedding array<float>")
    vectors.withColumn("component", F.lit("clash")).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    whole_numbers = np.floor(x.astype(float) * 256)
    fit = np.unique(whole_numbers, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    want = np.abs((whole_numbers - fit.mean(axis=0)) @ directions / np.sqrt(values))
    assert len(got) == 401 * 4
    for r in got:
        k = r.component - 1
        assert abs(r.whitened) == pytest.approx(want[r.vec_id, k], abs=1e-8)
        assert r.deviation == int(((len(fit) * whole_numbers[r.vec_id] - fit.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.n == len(fit) and r.identity_error < 1e-9


def test_whitening_of_few_vectors(spark):
    def whiten(*vectors):
        rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        return whitening.whiten_vectors(whole_vectors(rows)).collect()
    assert whiten(None) == [] and whiten([1.0, 2.0], [1.0, 2.0]) == []
    line = whiten([0.0, 0.0, 0.0], [1.0, 1.0, 2.0], [2.0, 2.0, 4.0])
    assert [r.component for r in line] == [1, 1, 1]
    assert sorted(r.whitened for r in line) == pytest.approx([-1.5 ** 0.5, 0, 1.5 ** 0.5])
    far = whiten([2.0 ** 30, 0.0], [0.0, 1.0], [1.0, 0.0])
    assert {r.deviation for r in far} == {None}


def plain_hard_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    ids, labels, x = (np.array(c) for c in zip(*rows))
    out = set()
    for i in np.flatnonzero(np.isin(ids, list(anchors))):
        score = x @ x[i]
        others = [j for j in np.lexsort([ids, -score]) if j != i]
        for p in [j for j in others if labels[j] == labels[i]][:5]:
            fits = [j for j in others if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("largest", [60, 2 ** 26])  # exact in floating point, and only as whole numbers
def test_hard_negatives_equal_a_full_scan(spark, monkeypatch, largest):
    for name, value in {"ANCHORS_TOGETHER": 20, "ROWS_PER_STRIPE": 300, "STEP": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(6)
    kinds = rng.normal(size=(5, 8))
    labels = rng.integers(0, 5, 900)
    x = (np.clip((kinds[labels] + rng.normal(size=(900, 8))) / 5, -1, 1) * largest).astype(np.int64)
    x[300:500] = x[300]  # many equal scores
    x[7] = 0
    rows = [(i, int(labels[i]), x[i].tolist()) for i in range(900)]
    odd = [(None, 1, x[1].tolist()), (2000, None, x[2].tolist()), (2001, 77, x[3].tolist())]
    table = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, label int, x array<long>").withColumn("low", F.lit("clash"))
    anchors = table.where("vec_id % 7 = 0 or vec_id = 2001")  # the last one has no other row of its label
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, anchors).collect()]
    assert len(got) == len(set(got)) > 1000
    assert set(got) == plain_hard_negatives([*rows, odd[2]], set(range(0, 900, 7)) | {2001})
    assert hard_negatives.mine_hard_negatives(table, table.limit(0)).count() == 0


def test_hard_negatives_never_send_vectors_to_every_machine(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_STRIPE", 100)
    rows = spark.range(400).selectExpr("id as vec_id", "cast(id % 3 as int) as label", "array(id % 17, id % 13) as x").checkpoint()
    found = hard_negatives._best_rows(
        rows, rows.where("vec_id % 10 = 0").selectExpr("*", "array(0L) as low", "array(1000L) as high"), np.eye(2), 5, True)
    assert found.count() == 200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_members_stop_walking_once_certified():
    rng = np.random.default_rng(8)
    near, far = rng.normal([100, 0, 0], 3, size=(600, 3)), rng.normal([-100, 0, 0], 3, size=(6000, 3))
    x = np.concatenate([near, far]).astype(np.int64)
    members = hard_negatives.Members(np.arange(50), np.zeros(50), x[:50], np.full(50, -hard_negatives.NO_SCORE),
                                     np.full(50, hard_negatives.NO_SCORE), np.array([1.0, 0, 0]), 5, same_label=True)
    members.walk(np.arange(len(x)), np.zeros(len(x)), x)
    assert members.best.shape[1] == 250
    assert members.compared < 50 * 1200
