"""The whole pipeline on a small table with copies and junk, all made up for the test."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline


def prose(rng: random.Random, n: int) -> str:
    words = ("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))
    return " ".join(w + "." if rng.random() < 0.1 else w for w in words)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_copies_and_junk_go_and_all_else_is_packed(spark):
    rng = random.Random(4)
    good = [prose(rng, 80) for _ in range(40)]
    junk = ["".join(rng.choices("#$%|!", k=3)) + " BUY!!! NOW!!! " * rng.randint(20, 30) for _ in range(20)]
    near = good[1].split()
    near[40] = "other"
    texts = good + [good[0], " ".join(near), None] + junk
    docs = [(i, text, None if i % 9 == 1 else "en", f"s{i % 2}", 0) for i, text in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(63) if i not in (40, 41, 42) and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} - {42} == set(range(40))
