"""Toxic words in and out of quotations, and license notices against a search of every run. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loyalty_lens.llm.licenses import CONTAINMENT, ROOM, TEMPLATES, find_licenses
from loyalty_lens.llm.toxicity import EXACT_HIT, FUZZY_HIT, build_automaton, characters, match_words, score_toxicity


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if (last := row) else row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_edits_are_counted_in_characters():
    draw, lexicon = random.Random(3), ["idiot", "crétin", "dummkopf", "größe", "canaïlle"]
    words = ["idiöt", "idi😀t", "cretin", "crètin", "grosse", "groesse"]
    for _ in range(3000):
        word = list(draw.choice(lexicon))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "e", "é", "ß", "😀", "t"])
        words.append("".join(word))
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    points, before = characters(data)
    assert points.tolist() == [ord(c) for c in " ".join(words)] and before[-1] == len(points)
    sizes = np.array([len(word) for word in words])
    end = np.cumsum(sizes + 1) - 1
    kinds = match_words(build_automaton([(word, True) for word in lexicon]), points, end - sizes, end)
    nearest = [min(_edits(word, entry) for entry in lexicon) for word in words]
    assert kinds.tolist() == [{0: EXACT_HIT, 1: FUZZY_HIT}.get(n, 0) for n in nearest]


def test_quoted_words_count_less_than_abuse(spark):
    labelled = {k: f"text {k} about the weather " + ("of today" if k % 2 else "scoundrel") for k in range(400)}
    long = "and many more words before it comes to an end, as the speaker had no wish to stop at that point of the evening"
    quoted = [
        '"scoundrel" he wrote', 'he wrote "scoundrel"', "he wrote “scoundrel” then", "er schrieb „scoundrel“ dann", "il écrit « scoundrel » puis",
        f'he wrote "{long} scoundrel {long}" then', 'a 5" pipe\n"scoundrel" he wrote',
    ]
    plain = ["scoundrel he wrote", "he wrote scoundrel", 'the "man" was a scoundrel to "all"', 'a 5" pipe, scoundrel', '"what" he wrote\nscoundrel']
    texts = labelled | {1000 + k: text for k, text in enumerate(quoted)} | {2000 + k: text for k, text in enumerate(plain)} | {3000: "nothing of that kind"}
    labels = spark.createDataFrame([(k, 1, 1 - k % 2) for k in labelled], "doc_id bigint, quality int, toxic int")
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(documents, labels).collect()}
    inside, outside = ([s for k, s in scores.items() if start <= k < start + 1000] for start in (1000, 2000))
    assert scores[3000] < min(inside) and max(inside) < min(outside)


def test_every_entry_of_a_large_lexicon_is_kept(spark):
    # 300 languages with one toxic word each, which no other shares.
    draw = random.Random(5)
    words = ["".join(draw.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(300)]
    texts = {k: f"text {k} {words[k // 2 % 300] if k % 2 else 'weather'}" for k in range(12_000)}
    labels = spark.createDataFrame([(k, 1, k % 2) for k in texts], "doc_id bigint, quality int, toxic int")
    scores = score_toxicity(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), labels, most=500).collect()
    assert min(r.score for r in scores if r.doc_id % 2) > max(r.score for r in scores if r.doc_id % 2 == 0)


def _best_share(words: list[str], template: str) -> float:
    """The largest share of the template's words in any run, looking at all of them."""
    own, width = set(template.split()), ROOM * len(template.split())
    return max((len(own & set(words[k : k + width])) for k in range(len(words))), default=0) / len(own)


@pytest.mark.parametrize("common", [False, True])
def test_notices_equal_a_search_of_every_run(spark, common):
    draw, texts = random.Random(11), []
    filler = ["lorem", "ipsum", "dolor", "sit"] + (["the", "license", "software", "under", "free", "permission"] if common else [])
    for _ in range(250):
        words = draw.choices(filler, k=draw.choice([0, 3, 16, 48, 70]))
        for _ in range(draw.randint(0, 2)):
            for word in draw.choice(TEMPLATES)[1].split():
                words += [word] * (draw.random() < draw.choice([0.8, 0.95, 1])) + draw.choices(filler, k=draw.choice([0, 0, 0, 1, 2]))
            words += draw.choices(filler, k=draw.choice([0, 5, 90]))
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)).collect()}
    some = 0
    for k, text in enumerate(texts):
        shares = [(label, _best_share(text.split(), template)) for label, template in TEMPLATES]
        expected = {label for label, share in shares if share >= CONTAINMENT - 1e-9}
        assert {n.label for n in found[k].notices} == expected
        if expected:
            assert max(n.containment for n in found[k].notices) == pytest.approx(max(share for _, share in shares))
        some += bool(expected)
    assert 30 < some < 220
