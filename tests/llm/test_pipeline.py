"""The corpus pipeline end to end on documents made up here."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_pipeline_applies_every_decision(spark, tmp_path):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices("abdeilmnorst", k=5)) for _ in range(60)]
        toxic = i % 6 == 0
        if toxic:  # made-up insults
            words[5:40:9] = ["zzfoul", "zzbad", "zzfoul", "zzrotten"]
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(toxic)))
    rows += [(1000 + i, rows[i][1], "en", "s0", 0) for i in range(1, 6)]  # copies
    rows += [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns + (["tokens"] if k == 4 else [])
        result.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        counts.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i in range(900) if i % 6}
    assert len(clean - counts[0]) <= 10 and len(counts[0] - clean - set(range(1000, 2002))) <= 10
    assert counts[1] == counts[0] - set(range(1001, 1006))  # nothing but repeated lines
    assert not {2000, 2001} <= counts[2]
    assert clean & counts[0] <= counts[2] and counts[3] <= counts[2]
    assert docs.where("text != '' and size(tokens) = 0").count() == 0
