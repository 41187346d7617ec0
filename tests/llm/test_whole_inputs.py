"""Corpus operators on inputs that crawls contain now and then: broken pages, markers of tokenizers, edited and empty texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
import time

import numpy as np
import pytest

from loyalty_lens.llm.fingerprints import delete_paragraphs, fingerprint_documents, insert_paragraphs
from loyalty_lens.llm.html_blocks import text_blocks
from loyalty_lens.llm.near_duplicates import near_duplicate_groups
from loyalty_lens.llm.packing import pack_documents


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>x", "<a '", '<a b="', "</", "<!-", "<script ", '<a ">"', "<p class='n'>t", "</script", "<a b=\">\" '", "<b><i>"]
)
@pytest.mark.parametrize("last", ["", ">"])
def test_broken_pages_take_no_longer(piece, last):
    start = time.perf_counter()
    text_blocks(piece * (1_000_000 // len(piece)) + last)
    assert time.perf_counter() - start < 20


def test_unclosed_markup_at_the_end():
    def texts(page):
        return [b.text for b in text_blocks(page)]

    assert texts("<p>one<p>two <b") == ["one", "two <b"]
    assert texts("<p>one<!-- two > three") == texts("<p>one<!-- two") == texts("<p>one<script>two > three") == texts("<p>one<style>two") == ["one"]
    assert texts("1 < 2 and no tag") == ["1 < 2 and no tag"]
    assert texts("<p title='a > b'>one</p><p title=\"a < b\">two") == ["one", "two"]


def test_markers_of_the_tokenizer_keep_their_id(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as vocabulary:
        markers = [token["content"] for token in json.load(vocabulary)["added_tokens"]]
    draw = random.Random(2)
    pieces = [*markers * 6, "word", " word", " ", "\n\n", "'s", "é", "<|", "|>", "endoftext", "12", "."]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(400)]
    texts += ["a <|endof", "text|> b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    ids: dict = {}
    for p in sorted(pack_documents(docs).collect(), key=lambda p: p.start):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.token_bytes), "<u4").tolist())
    tokenizer = tokenizers.Tokenizer.from_file(file)
    assert ids == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for k, text in enumerate(texts)}


def test_edited_texts_and_their_order(spark):
    texts = {4: "", 9: "abcdef", 7: "vwxyz", 30: None, 12: "same", 11: "same"}
    rows = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc_id] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1.0) == (row.fingerprint == row.edited_fingerprint)
    assert rows[4].near_edited == rows[30].near_edited == rows[12].near_next == 1.0
    assert rows[4].near_next == 1.0 and rows[11].near_next < 1.0


def test_paragraphs_are_inserted_and_deleted_without_the_text(spark):
    long = "A paragraph of more than sixty-four characters, so that it is counted in several pieces. " * 3
    cases = [("one\ntwo", "three", "two\nthree\none"), ("", "one", "one\n"), (long, "x\nx", f"x\n{long}\nx"), ("one", "", "\none"), ("one", None, "one")]

    def prints(texts):
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        return fingerprint_documents(frame).select("doc_id", "fingerprint")

    more = spark.createDataFrame([(k, paragraph) for k, (_, paragraph, _) in enumerate(cases)], "doc_id bigint, paragraph string")
    before, after = prints([c[0] for c in cases]), prints([c[2] for c in cases])
    inserted = insert_paragraphs(before.join(more, "doc_id"), paragraphs="paragraph")
    deleted = delete_paragraphs(after.join(more, "doc_id"), paragraphs="paragraph")
    assert {tuple(r)[:2] for r in inserted.collect()} == {tuple(r) for r in after.collect()}
    assert {tuple(r)[:2] for r in deleted.collect()} == {tuple(r) for r in before.collect()}


def test_pages_of_a_template_are_not_all_compared(spark):
    """Made-up pages that share half of their words, and a few real near copies among them."""
    draw, template = random.Random(7), " ".join(f"menu{k}" for k in range(100))

    def pages(n: int) -> dict[int, str]:
        texts = {k: f"{template} {' '.join(f'word{draw.randrange(10**9)}' for _ in range(70))}" for k in range(n)}
        return texts | {n + k: texts[k] + " more" for k in range(0, n, 100)}

    took = {}
    for n in (1000, 4000):
        texts = pages(n)
        docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
        start = time.perf_counter()
        found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, shingle=2).collect()}
        took[n] = time.perf_counter() - start
        assert found == {k: k - n if k >= n else k for k in texts}
    assert took[4000] < 3 * took[1000] + 10
