"""Exact duplicate groups against a comparison of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loyalty_lens.llm import exact_duplicates
from loyalty_lens.llm.exact_duplicates import exact_duplicate_groups

SCHEMA = "doc_id bigint, text string, key string, part string, group_size int"


def _documents() -> list[tuple]:
    draw = random.Random(6)
    start = "The same beginning of many texts, longer than what the second step looks at. "
    texts = [None, "", " ", "\n\t ", "a b", "a  b", "a b", " a b", "w " * 300_000, *(start + str(k) for k in range(30)), *(f"text {k}" for k in range(30))]
    rows = [(k, draw.choice(texts)) for k in range(200)] + [(k, "a text of a third of all rows") for k in range(200, 300)]
    return rows + [(None, "a b"), (None, "no id here"), (None, "no id here"), (7, rows[7][1]), (999, "only once")]


@pytest.mark.parametrize("marks", [64, 64 << 20])
def test_equals_comparing_all_texts(spark, monkeypatch, marks):
    # With 64 marks nearly all texts look shared, which must not change the result.
    monkeypatch.setattr(exact_duplicates, "MARKS", marks)
    rows = _documents()
    whole = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups: dict[str, list] = {}
    for (doc_id, _), text in zip(rows, whole):
        groups.setdefault(text, []).append(doc_id)
    expected = []
    for (doc_id, _), text in zip(rows, whole):
        keep = min((i for i in groups[text] if i is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    found = exact_duplicate_groups(spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], SCHEMA), digests=True)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_unique_texts_are_not_hashed(spark):
    docs = spark.createDataFrame([(1, "short", "", "", 0), (2, "much longer", "", "", 0), (3, "short", "", "", 0)], SCHEMA)
    assert {r.doc_id: r.text_sha256 is None for r in exact_duplicate_groups(docs).collect()} == {1: False, 2: True, 3: False}
    assert exact_duplicate_groups(docs.limit(0)).collect() == []
