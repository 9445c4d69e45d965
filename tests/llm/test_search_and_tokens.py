"""Vector search against a full scan; tokens against encoding each text whole."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendready.llm import bpe, nearest


def test_nearest_vectors_reach_the_full_scan(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)).round(3)
    x[100:400] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20).collect()
    x = x.astype(np.float32).astype(float)
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(x[q] @ x[r.vec_id], abs=1e-12) for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(3000), -scores]) if i != q][:20]
        hits += len(set(best) & {r.vec_id for r in own})
        if q in range(100, 400):
            assert [r.vec_id for r in own] == best
    assert hits / (150 * 20) >= 0.9
    assert {r.query_id for r in got} == set(range(0, 3000, 20))
    few = vectors.where("vec_id < 5 or vec_id >= 5000")
    assert nearest.nearest_vectors(few, few.where("vec_id = 0"), k=20).count() == 4
    assert nearest.nearest_vectors(few.where("vec_id > 5000"), few, k=20).count() == 0


@pytest.mark.parametrize("radius", [0, 7, 8, 20, 31, 64])
def test_index_finds_all_codes_within_the_radius_of_several(radius):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 256, size=(501, 8), dtype=np.uint8)
    wanted = codes[:9] ^ (rng.random(size=(9, 8)) < 0.3).astype(np.uint8)  # some bits off
    found, near = nearest._SubstringIndex(codes, radius).within(wanted)
    distance = np.bitwise_count(wanted[:, None] ^ codes).sum(axis=2)
    got = np.zeros(distance.shape, dtype=bool)
    got[:, found] = near
    assert (got == (distance <= radius)).all()
    assert len(found) < len(codes) or radius > 15


def test_large_vectors_rank_by_their_exact_scores():
    rng = np.random.default_rng(5)
    x = 1e6 * rng.normal(size=(400, 16))
    x[50:90] = x[50]
    ids, bits = np.arange(400), rng.integers(0, 256, size=(400, 8), dtype=np.uint8)
    for radius in (0, 30, 64):  # too few rows within the radius, some, all
        longest = np.linalg.norm(x, axis=1).max()
        got = nearest._rank(nearest._SubstringIndex(bits, radius), ids, x, longest, ids[45:60], x[45:60], bits[45:60], 5)
        for q in range(45, 60):
            near = np.bitwise_count(bits ^ bits[q]).sum(axis=1) <= radius
            near[q] = False
            near = near if near.sum() >= 5 else ids != q
            scores = (x * x[q]).sum(axis=1)
            assert got.vec_id[got.query_id == q].tolist() == [i for i in np.lexsort([ids, -scores]) if near[i]][:5]


def test_tokens_equal_encoding_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(2)
    parts = ["word", " the", " ", "  ", "\n", "\t", ",", ". ", "'s", "<|endoftext|>", "é", "12", "你好", "😀", " it's", "\u00a0", "\r\n"]
    shared = "".join(rng.choices(parts, k=3000))
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 50, 4000]))) + rng.choice(["", shared]) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None)], "doc_id long, text string").withColumn("tokens", F.lit("own"))
    got = bpe.encode_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})
    for r in got.collect():
        text = [*texts, ""][r.doc_id]
        ids = whole.encode(text, add_special_tokens=False).ids
        assert r.tokens == ids
        assert r.decoded == whole.decode(ids, skip_special_tokens=False) == text


def test_equal_passages_are_cut_alike():
    rng = random.Random(3)
    passage = " ".join(rng.choices(["one", "two", "three", "four"], k=5000))
    first, second = (set(p for p, core in bpe.split_for_reuse(x + passage) if core) for x in ("", "something else. "))
    assert len(first & second) >= len(first) - 2 > 5
