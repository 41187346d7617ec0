"""The corpus operators on small made-up documents, odd rows included."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from loyalty_lens.llm.components import connected_components
from loyalty_lens.llm.fingerprints import fingerprint_documents
from loyalty_lens.llm.html_blocks import text_blocks
from loyalty_lens.llm.licenses import find_licenses
from loyalty_lens.llm.mixing import join_by_source, mix_sources
from loyalty_lens.llm.near_duplicates import near_duplicate_groups
from loyalty_lens.llm.packing import pack_documents
from loyalty_lens.llm.page_text import extract_main_text, sample_pages, train_labeller
from loyalty_lens.llm.quality_model import score_quality, train_quality_model
from loyalty_lens.llm.quality_rules import binomial_tail, judge_documents
from loyalty_lens.llm.secret_ledger import mask_secrets, secrets_by_document
from loyalty_lens.llm.toxicity import EXACT_HIT, FUZZY_HIT, STEM_HIT, build_automaton, match_words, score_toxicity
from loyalty_lens.llm.words import Chunk, find_words
from loyalty_lens.session import checkpoint_root

# Columns named like the operators' own, to see that they do not clash.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, score double, kept boolean"
LABELS = "doc_id bigint, quality int, toxic int"


def _documents(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "a", 0, 1, 0.0, False) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, null keys, a very long text, and a repeated row."""
    rows = [
        (1, None, None, None, None, None, None, None), (2, "", "en", "a", 0, 1, 0.0, True), (3, " \n\t ", "en", "a", 0, 1, 0.0, True),
        (4, "word " * 200_000, "en", "b", 0, 1, 0.0, True), (5, "one two three", "en", "a", 0, 1, 0.0, True),
        (5, "one two three", "en", "a", 0, 1, 0.0, True), (None, "a text without a key", "en", None, 0, 1, 0.0, True), (7, "é" * 70, "fr", "c", 0, 1, 0.0, True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (4, 0, 1), (None, 1, 1)], LABELS)


def _ledger(spark) -> str:
    return f"{checkpoint_root(spark)}/ledger-{random.random()}"


OPERATORS = {
    "near_duplicates": lambda spark, docs, labels: near_duplicate_groups(docs),
    "quality_rules": lambda spark, docs, labels: judge_documents(docs, labels),
    "toxicity": lambda spark, docs, labels: score_toxicity(docs, labels),
    "licenses": lambda spark, docs, labels: find_licenses(docs),
    "secrets": lambda spark, docs, labels: secrets_by_document(docs, _ledger(spark), "one"),
    "mixing": lambda spark, docs, labels: mix_sources(docs),
    "quality_model": lambda spark, docs, labels: score_quality(docs, train_quality_model(docs, labels)),
    "fingerprints": lambda spark, docs, labels: fingerprint_documents(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, odd, labels, name):
    ids = sorted(str(r.doc_id) for r in OPERATORS[name](spark, odd, labels).collect())
    assert ids == sorted(["1", "2", "3", "4", "5", "5", "None", "7"])
    assert OPERATORS[name](spark, odd.limit(0), labels.limit(0)).collect() == []


def test_near_duplicates_equal_brute_force(spark):
    random.seed(1)
    words = [f"w{k}" for k in range(60)]
    base = [random.choices(words, k=40) for _ in range(6)]
    texts = {}
    for k in range(90):
        text = list(random.choice(base))
        for _ in range(random.randint(0, 4)):
            text[random.randrange(40)] = random.choice(words)
        texts[k] = " ".join(text).upper() if k % 7 == 0 else " ".join(text)
    sets = {i: set(itertools.pairwise(t.lower().split())) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_groups(_documents(spark, texts), shingle=2).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_binomial_tail(spark):
    # P(X <= 1) for four throws of a coin is 5/16.
    row = spark.range(1).select(binomial_tail(F.lit(1).cast("bigint"), F.lit(4).cast("bigint"), 0.5).alias("p")).first()
    assert row.p == pytest.approx(5 / 16)


def test_repeated_words_and_lines(spark):
    text = "a b c d e x a b c d e\nsame line\nsame line"
    row = judge_documents(_documents(spark, {1: text}), spark.createDataFrame([], LABELS)).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.base_failed) == (15, 10, 1, True)


def test_ledger_scans_new_content_once(spark):
    # Made-up credentials.
    first = _documents(spark, {1: 'token = "abcdef123456" end', 2: "nothing", 3: 'token = "abcdef123456" end'})
    ledger = _ledger(spark)
    spans = {r.doc_id: r.spans for r in secrets_by_document(first, ledger, "one").collect()}
    assert spans == {1: "assign:0:21", 2: "", 3: "assign:0:21"}
    second = first.union(_documents(spark, {4: "password: hunter22"}))
    found = {r.doc_id: r.n_assign for r in secrets_by_document(second, ledger, "two").collect()}
    assert found == {1: 1, 2: 0, 3: 1, 4: 1}
    assert spark.read.parquet(f"{ledger}/two/scanned").count() == 1
    masked = {r.doc_id: r.text for r in mask_secrets(second, ledger, "three").collect()}
    assert "abcdef" not in masked[1] and "hunter" not in masked[4] and masked[2] == "nothing"


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random letters, no real key.
    letters = random.Random(3)
    lines = ["".join(letters.choices("ABCDEFGHwxyz0123456789+/", k=64)) for _ in range(400)] + ["AKIA" + "Q7" * 12, "0123456789abcdef" * 4, "Zk9+xw=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    texts = {
        1: "\n".join(["Before it.", begin, *lines, end, "After it."]),
        2: "\r\n".join(["Before it.", begin, *headers, *lines, "After it."]),
        3: "Before it. secret = " + " ".join([begin, *lines, "After it."]),
        4: 'Before it. key = "' + "\\n".join([begin, *headers, *lines]) + '"; After it.',
        5: "\n".join(["Before it.", begin, *lines[:9], begin.replace("RSA", "EC"), *lines[9:], end.replace("RSA", "EC"), "After it."]),
        6: "\n".join(["Before it.", "-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1 (made up)", "", *lines, "-----END PGP PRIVATE KEY BLOCK-----", "After it."]),
    }
    docs = _documents(spark, texts)
    for row in mask_secrets(docs, _ledger(spark), "one").collect():
        assert not [line for line in [*lines, "PRIVATE KEY", "0A1B2C3D"] if line in row.text]
        assert row.text.startswith("Before it.") and row.text.endswith("After it.") and len(row.text) < 99
    spans = {r.doc_id: r.spans.split(",") for r in secrets_by_document(docs, _ledger(spark), "one").collect()}
    assert f"private_key:11:{texts[1].index(end) + len(end)}" in spans[1]
    assert f"private_key:12:{texts[2].index(lines[-1]) + len(lines[-1])}" in spans[2]


def test_large_small_and_absent_sources_meet_their_row(spark):
    names = ["big"] * 60 + [None] * 30 + [f"s{i}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    sources = spark.createDataFrame([(n, f"plan of {n}") for n in set(names) - {"s0"}], "source string, plan string")
    joined = [tuple(r) for r in join_by_source(rows, sources).collect()]
    assert sorted(joined, key=lambda r: r[0]) == [(i, n, f"plan of {n}") for i, n in enumerate(names) if n != "s0"]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", "abc"[i % 3], 0, 0, 0.0, True) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=9)
    assert max(r.copies for r in mixed) <= 3
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(sum(r.size for r in mixed))


def test_packing_is_gapless_and_keeps_limits(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    import numpy as np

    texts = {1: "Hello  world,\n it's me. " * 90, 2: "", 3: None, 4: "naïve  café   end ", 5: "x" * 300, 6: " lead"}
    docs = _documents(spark, texts).withColumn("prompt", F.when(F.col("doc_id") == 1, "Say hello: "))
    pieces = pack_documents(docs, sequence_tokens=64, most_pieces=4, most_loss_tokens=48).collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_bytes) for p in own), "<u4").tolist()
        before = tokenizer.encode("Say hello: ", add_special_tokens=False).ids if i == 1 else []
        assert ids == before + tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        sequence = list(sequence)
        assert [p.offset for p in sequence] == [sum(q.length for q in sequence[:k]) for k in range(len(sequence))]
        assert sum(p.length for p in sequence) <= 64 and len(sequence) <= 4 and sum(p.loss_tokens for p in sequence) <= 48


def test_fingerprints_ignore_paragraph_order(spark):
    rows = {r.doc_id: r for r in fingerprint_documents(_documents(spark, {1: "first\nsecond", 2: "second\nfirst", 3: "first\nthird"})).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    assert rows[2].near_next == 1.0


def _colliding_texts() -> tuple[str, str]:
    """Two made-up texts of 64 characters with the same xxhash64: the fifth word undoes the change of the first."""
    one, two, full = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, (1 << 64) - 1

    def after(word: bytes) -> int:
        x = (42 + one + two + int.from_bytes(word, "little") * two) & full
        return ((x << 31 | x >> 33) * one) & full

    for k in itertools.count():
        first, other = b"aaaaaaaa", b"%08d" % k
        gap = (after(first) - after(other)) * pow(two, -1, 1 << 64) & full
        for fill in (b"O" * 8, *(bytes(random.Random(n).choices(range(33, 127), k=8)) for n in range(20))):
            changed = (int.from_bytes(fill, "little") + gap & full).to_bytes(8, "little")
            if all(32 < byte < 127 for byte in changed):
                return (first + b"-" * 24 + fill + b"-" * 24).decode(), (other + b"-" * 24 + changed + b"-" * 24).decode()


def test_fingerprints_tell_texts_with_one_hash_apart(spark):
    texts = dict(enumerate(_colliding_texts()))
    docs = _documents(spark, texts)
    assert docs.select(F.xxhash64("text")).distinct().count() == 1
    assert len({r.fingerprint for r in fingerprint_documents(docs).collect()}) == 2


def test_automaton_matches_words_within_one_edit():
    import numpy as np

    text = "clown clwn clowns crown clxwn clo stemming stem stew cclown clxxn"
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(Chunk(0, data, np.array([0, len(data)])))
    kinds = match_words(build_automaton([("clown", True), ("stem", False)]), data, words.begin, words.end)
    assert kinds.tolist() == [EXACT_HIT, FUZZY_HIT, FUZZY_HIT, FUZZY_HIT, FUZZY_HIT, 0, STEM_HIT, STEM_HIT, 0, FUZZY_HIT, 0]


def test_toxic_words_of_a_rare_language_are_learned(spark):
    # Made-up texts: one toxic text in twenty holds the rare word.
    texts = {k: f"text {k} " + ("weather" if k % 2 else "schurke" if k % 40 == 0 else "scoundrel") for k in range(800)}
    labels = spark.createDataFrame([(k, 1, 1 - k % 2) for k in texts], LABELS)
    scores = {r.doc_id: r.score for r in score_toxicity(_documents(spark, texts), labels, most=40).collect()}
    assert min(scores[0], scores[2]) > scores[1]


def test_license_notices(spark):
    texts = {1: "x " * 500 + "Released under the MIT License.", 2: "All rights\nreserved, cc by", 3: "the license of the house"}
    rows = {r.doc_id: r for r in find_licenses(_documents(spark, texts)).collect()}
    assert (rows[1].labels, rows[1].n_base, rows[1].first_word) == ("mit", 0, None)
    assert (rows[2].labels, rows[2].first_word, rows[2].last_word) == ("cc-by,reserved", 0, 3)
    assert (rows[3].labels, rows[3].score) == ("", 0.0)


def test_html_blocks():
    page = "<div class='a b'>x <b>y</b>z &amp;amp; &lt;<p>one<p>two<script>if (a<b) '</p>'</script><!-- <p>no --></div>1 < 2"
    assert [b.text for b in text_blocks(page)] == ["x yz &amp; <", "one", "two", "1 < 2"]
    assert text_blocks(page)[0].path == ("div", "a", "b")


def test_page_text_on_a_new_layout(spark):
    article = "".join(f"<p>Sentence {k} tells what happened next, and it does so at some length.</p>" for k in range(5))
    known = [(k, "u", f"<nav><a>Home</a></nav><article><h1>Title {k}</h1>{article}</article><footer>Imprint</footer>") for k in range(30)]
    new = f"<div class='menu'><a>Start</a></div><div class='post-content'>{article}</div><div id='comments'><p>Well said!</p></div>"
    pages = spark.createDataFrame([*known, (98, "u", new), (99, None, None)], "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages, train_labeller(pages.where("page_id < 30"))).collect()}
    assert texts[98] == " ".join(re.findall("<p>(.*?)</p>", article)) and texts[99] == ""
    assert texts[0].startswith("Title 0 Sentence 0") and "Imprint" not in texts[0]


def _forum_page(k: int) -> tuple[str, list[str]]:
    """A made-up page of plain containers, and its article."""
    article = [f"Post {k} part {part} tells how the old engine was taken apart, cleaned and put together again." for part in range(4)]
    menu = "<div><a href='/'>Start</a></div><div><a href='/f'>Forum</a></div><div>Rules: be kind to each other and search before you ask a question here.</div>"
    return f"<div>{menu}<div>{''.join(f'<div>{a}</div>' for a in article)}</div><div><a href='/i'>Imprint</a></div><div>Board software 1.2</div></div>", article


def test_page_text_where_no_page_names_its_article(spark):
    pages = spark.createDataFrame([(k, "u", _forum_page(k)[0]) for k in range(60)], "page_id bigint, url string, html string")
    labeller = train_labeller(pages.where("page_id < 40"))
    assert labeller is not None
    assert {r.page_id: r.text for r in extract_main_text(pages, labeller).collect()} == {k: " ".join(_forum_page(k)[1]) for k in range(60)}


def test_articles_far_down_a_page_are_learned_from(spark):
    html = f"<script>{'x' * 250_000}</script><p>Menu</p><article><p>What happened next.</p></article>"
    assert train_labeller(spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")) is not None


def test_copies_of_a_page_are_sampled_once(spark):
    pages = spark.createDataFrame([(k, "u", f"<p>{max(0, k - 90)}</p>") for k in range(100)], "page_id bigint, url string, html string")
    assert sorted(r.html for r in sample_pages(pages, 10).collect()) == [f"<p>{k}</p>" for k in range(10)]


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_scores_on_held_out_labels(spark, sf_medium, label):
    documents, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    known = labels.where(~held_out)
    scores = score_toxicity(documents, known) if label == "toxic" else score_quality(documents, train_quality_model(documents, known))
    tested = scores.join(labels.where(held_out), "doc_id").collect()
    right = sum((r.score >= 0.3) == bool(r[label]) for r in tested)
    assert right >= 0.9 * len(tested)
