"""The corpus pipeline from documents to packed sequences. All documents are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def test_good_documents_are_packed_whole_and_once(spark, tmp_path):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    texts = {i: " ".join(rng.choices(words, k=150)) + "." for i in range(40)}
    texts[40] = texts[7]
    texts[41] = texts[7] + " again"
    texts[42], texts[43], texts[44] = "too short", "", None
    rows = [(i, text, "en", "web") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 42), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    lengths, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        lengths[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    # One source is its own target, so the mix takes each document once.
    assert sorted(lengths) == list(range(40))
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
