"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import itertools
import math
import random
import re

from loyalty_lens.llm.filter_audit import FILTERS, audit_filter_orders, failure_masks, neighbour_swaps

SCHEMA = "doc_id bigint, text string, lang string, part string, mask int, docs int"
LABELS = "doc_id bigint, quality int, toxic int"


def _fails(documents: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in documents),
        }
        found.append({name for name, failed in tests.items() if failed})
    return found


def _brute_force(documents: list[tuple], labels: dict) -> dict:
    fails, rows = _fails(documents), {}
    for part in {lang or "" for *_, lang in documents}:
        own = [(f, labels.get(i, (0, 0))) for (i, _, lang), f in zip(documents, fails) if (lang or "") == part]
        removed_in = {}
        for order in itertools.permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone, before = [d for d in left if name in d[0]], left
                left = [d for d in before if name not in d[0]]
                removed_in[order, name] = len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == {name} for f, _ in own),
                    sum(mark[0] == 1 for _, mark in gone), sum(mark[1] == 1 for _, mark in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(sum(n for (_, name), n in removed_in.items() if name == order[step - 1]))
    return rows


def _result(spark, documents, labels) -> dict:
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 1) for i, t, lang in documents], SCHEMA)
    marks = spark.createDataFrame([(i, *mark) for i, mark in labels.items()], LABELS)
    found = audit_filter_orders(failure_masks(docs, marks)).collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(found) == len({(r.part, r.filter_order, r.step) for r in found})
    return {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found}


def test_equals_filtering_in_every_order(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "é" * 9, "LOUD " * 300, "w " * 250_000]
    for _ in range(40):
        words = [draw.choice("abcdefgh") + str(draw.randrange(draw.choice([20, 900]))) for _ in range(draw.choice([5, 199, 200, 400]))]
        texts.append(" ".join(words) + draw.choice(["", " #", " UPPER" * 20]))
    documents = [(k, draw.choice(texts), draw.choice(["en", "fr", "", None])) for k in range(160)]
    documents += [(None, texts[8], "en"), (None, texts[8], "en"), (5, *documents[5][1:]), (900, "only here", "de")]
    labels = {k: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(0, 160, 2)}
    assert _result(spark, documents, labels) == _brute_force(documents, labels)


def test_no_documents(spark):
    assert audit_filter_orders(failure_masks(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))).collect() == []


def test_neighbour_swaps_reach_every_order():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for place in neighbour_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(neighbour_swaps(n)))
