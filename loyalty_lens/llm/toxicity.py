"""Toxicity scores from a learned lexicon that also matches misspelled words.

The lexicon comes from labelled documents: words, and stems of words, that stand in
toxic documents far more often than elsewhere. A Levenshtein automaton is intersected
with the lexicon's trie once; the result is one transition table that reads the words
of all texts in step, whatever the size of the lexicon. Each hit is weighed by its
surroundings: between quotation marks it counts as reported speech, next to other hits
or to a form of address as abuse.

A quotation reaches from one mark to the next one of its line, whatever their kind, as
languages differ in which mark opens and which closes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.quality_model import labelled_sample
from loyalty_lens.llm.words import LOWER, NOT_ALPHANUMERIC, Chunk, find_words, hash_words, text_chunks

#: Labelled documents to fit the weights to at most, per label value.
SAMPLE_PER_LABEL = 3000
#: Shortest word that may be misspelled, and shortest stem.
FUZZY_LENGTH, STEM_LENGTH = 5, 3
#: Words on each side of a hit that say how it is meant.
CONTEXT_WORDS = 12
ADDRESS = ("you", "your", "youre", "tu", "toi", "vous", "du", "dich", "ihr", "usted", "eres")
QUOTES = np.array([ord(mark) for mark in '"“”„«»'])

DEAD, STEM = 0, 1
EXACT_HIT, FUZZY_HIT, STEM_HIT = 1, 2, 3
#: Exact, misspelled and stem hits outside quotations, hits inside, hits near others, hits near a form of address.
N_FEATURES = 6
PRIOR = np.array([2.5, 1.2, 1.5, 0.4, 0.5, 0.5, -3.5])


def learn_lexicon(labelled: DataFrame) -> list[tuple[str, bool]]:
    """Entries (text, whole word) that mark documents with label 1.

    Spark counts the documents of every word, and of every beginning that two or more
    different words of a document share; ``$`` ends a word. A beginning qualifies if its surplus in toxic documents is no chance (a likelihood
    ratio) and large. Of qualifying beginnings the shortest is taken, made longer as
    long as that loses no documents: so a single word stays whole, a family of words
    becomes its stem.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F\xAB\xBB\x{2000}-\x{206F}]{3,40}"), F.lit(0)))
    ends = F.transform(words, lambda w: F.concat(w, F.lit("$")))
    beginnings = F.flatten(F.transform(ends, lambda w: F.transform(F.sequence(F.lit(STEM_LENGTH), F.length(w) - 1), lambda n: F.substring(w, F.lit(1), n))))
    parts = labelled.select("label", ends.alias("ends"), F.array_sort(beginnings).alias("sorted"))
    shared = F.array_distinct(F.filter("sorted", lambda part, i: F.get("sorted", i + 1) == part))
    parts = parts.select("label", F.explode(F.concat("ends", shared)).alias("part"))
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counted = parts.groupBy("part").agg(
        F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("label") == 0).alias("b")
    ).where("a >= 4")
    rate = toxic / (toxic + clean)
    both = F.col("a") + F.col("b")
    surplus = F.col("a") * F.log(F.col("a") / (both * rate)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (both * (1 - rate)))).otherwise(0.0)
    strong = (surplus >= 12) & (F.col("b") / clean <= 0.05 * F.col("a") / toxic)
    found = {r.part: r.a for r in counted.where(strong).collect()}
    children: dict[str, list[str]] = {}
    for part in found:
        children.setdefault(part[:-1], []).append(part)
    chosen: set[str] = set()
    begun: set[str] = set()
    for part in sorted(found, key=lambda p: (len(p), p)):
        if part in begun or any(part[:n] in chosen for n in range(STEM_LENGTH, len(part) + 1)):
            continue
        longer = part
        while longer in children and found[best := max(children[longer], key=found.get)] >= 0.95 * found[part]:
            longer = best
        chosen.add(longer)
        begun.update(longer[:n] for n in range(STEM_LENGTH, len(longer) + 1))
    return [(p.rstrip("$"), p.endswith("$")) for p in sorted(chosen)]


@dataclass
class Automaton:
    """Transitions by state and letter, and the kind of hit if a word ends in a state."""

    letters: np.ndarray
    step: np.ndarray
    hit: np.ndarray

    @cached_property
    def column(self) -> np.ndarray:
        """Column of ``step`` for every character; 0 for those that no entry has."""
        columns = np.zeros(0x110000, np.int32)
        columns[self.letters] = np.arange(1, len(self.letters) + 1)
        return columns


def build_automaton(lexicon: list[tuple[str, bool]]) -> Automaton:
    """Intersect the lexicon's trie with the automaton for one edit, and make the result deterministic.

    A state is the set of (trie node, edits so far) that a word's beginning can stand
    for. Stems and short words take no edits.
    """
    children, is_end, takes_edits = [{}, {}], [False, False], [False, True]
    stems: set[int] = set()
    for text, whole in lexicon:
        for root in (0, 1) if whole and len(text) >= FUZZY_LENGTH else (0,):
            node = root
            for letter in map(ord, text):
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    is_end.append(False)
                    takes_edits.append(bool(root))
                node = children[node][letter]
            if whole:
                is_end[node] = True
            else:
                stems.add(node)
    letters = sorted({letter for node in children for letter in node})

    def follow(state: frozenset, letter: int) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in children[node]:
                reached.add((children[node][letter], edits))
            if takes_edits[node] and not edits:
                reached.add((node, 1))
                for skipped in children[node].values():
                    reached.add((skipped, 1))
                    if letter in children[skipped]:
                        reached.add((children[skipped][letter], 1))
        return frozenset(x for x in reached if not (x[1] and (x[0], 0) in reached))

    def kind(state: frozenset) -> int:
        if any(is_end[node] and not edits for node, edits in state):
            return EXACT_HIT
        one_more = any(not edits and takes_edits[node] and any(is_end[c] for c in children[node].values()) for node, edits in state)
        return FUZZY_HIT if one_more or any(is_end[node] for node, _ in state) else 0

    start = frozenset({(0, 0), (1, 0)})
    numbers, waiting, rows, hits = {start: 2}, [start], [[DEAD] * (len(letters) + 1), [STEM] * (len(letters) + 1)], [0, STEM_HIT]
    for state in waiting:
        row = []
        for letter in [-1, *letters]:
            after = follow(state, letter)
            if any(node in stems for node, _ in after):
                row.append(STEM)
                continue
            if after and after not in numbers:
                numbers[after] = len(numbers) + 2
                waiting.append(after)
            row.append(numbers[after] if after else DEAD)
        rows.append(row)
        hits.append(kind(state))
    return Automaton(np.array(letters, np.int64), np.array(rows, np.int32), np.array(hits, np.int8))


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and before each byte the number of characters that begin before it."""
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    points, tail = padded[at], [padded[at + k] & 0x3F for k in (1, 2, 3)]
    for least, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        wide = np.flatnonzero(padded[at] >= least)
        value = padded[at[wide]] & bits
        for k in range(more):
            value = value << 6 | tail[k][wide]
        points[wide] = value
    return np.minimum(points, 0x10FFFF), np.concatenate([[0], np.cumsum(begins)])


def _blank_marks(data: np.ndarray, points: np.ndarray, before: np.ndarray) -> None:
    """Turn the bytes of typographic punctuation into spaces, so that it ends words as ASCII punctuation does."""
    general, guillemets = (points >= 0x2000) & (points <= 0x206F), np.isin(points, [0xAB, 0xBB])
    if general.any() or guillemets.any():
        at = np.flatnonzero(np.diff(before))
        for k in range(3):
            data[at[general] + k] = 0x20
        for k in range(2):
            data[at[guillemets] + k] = 0x20


def match_words(automaton: Automaton, points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Kind of hit of each word, 0 for none. All words move one character at a time; those that can match nothing drop out."""
    state = np.full(len(begin), 2, np.int32)
    active, at = np.arange(len(begin)), 0
    while len(active):
        state[active] = automaton.step[state[active], automaton.column[points[begin[active] + at]]]
        at += 1
        active = active[(state[active] > STEM) & (end[active] - begin[active] > at)]
    return automaton.hit[state]


def quoted_places(points: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each place stands between two quotation marks of its line. ``starts`` are the texts' first characters."""
    marks = np.concatenate([[0], np.cumsum(np.isin(points, QUOTES))])
    lines = np.unique(np.concatenate([starts, np.flatnonzero(points == ord("\n")), [len(points)]]))
    line = np.searchsorted(lines, places, "right")
    return ((marks[places] - marks[lines[line - 1]]) % 2 == 1) & (marks[lines[line]] > marks[places])


def hit_features(chunk: Chunk, automaton: Automaton) -> np.ndarray:
    """Per text of a chunk: damped counts of its hits by kind and surroundings."""
    data = LOWER[chunk.data]
    points, before = characters(data)
    _blank_marks(data, points, before)
    words = find_words(Chunk(chunk.first, data, chunk.offsets), NOT_ALPHANUMERIC)
    kinds = match_words(automaton, points, before[words.begin], before[words.end])
    hits = np.flatnonzero(kinds)
    counts = np.zeros((len(chunk), N_FEATURES))
    if not len(hits):
        return counts
    row, kind = words.row[hits], kinds[hits]
    per_row = words.per_row(len(chunk))
    first = (np.cumsum(per_row) - per_row)[row]
    low = np.maximum(hits - CONTEXT_WORDS, first)
    high = np.minimum(hits + CONTEXT_WORDS, first + per_row[row] - 1)
    quoted = quoted_places(points, before[words.begin[hits]], before[chunk.offsets])
    text = np.frombuffer(" ".join(ADDRESS).encode(), np.uint8)
    forms = hash_words(text, find_words(Chunk(0, text, np.array([0, len(text)]))))
    upto = np.concatenate([[0], np.cumsum(kinds > 0)])
    neighbours = upto[high + 1] - upto[low] - 1
    address = np.concatenate([[0], np.cumsum(np.isin(hash_words(data, words), forms))])
    addressed = address[high + 1] - address[low]
    columns = [(kind == k) & ~quoted for k in (EXACT_HIT, FUZZY_HIT, STEM_HIT)] + [quoted, ~quoted & (neighbours > 0), ~quoted & (addressed > 0)]
    for k, chosen in enumerate(columns):
        counts[:, k] = np.bincount(row, chosen, len(chunk))
    # One word with a suspect stem is chance; a family of them is not.
    counts[:, STEM_HIT - 1] = np.maximum(0, counts[:, STEM_HIT - 1] - 1)
    return np.log1p(counts)


def fit_weights(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near PRIOR where the labels say little."""
    x, w = np.column_stack([features, np.ones(len(features))]), PRIOR.copy()
    hold = np.full(len(w), 2.0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - labels)) + hold * (w - PRIOR)
        curve = (x.T * (importance * p * (1 - p))) @ x + np.diag(hold)
        w -= np.linalg.solve(curve, slope)
    # More hits never make a text less toxic.
    return np.append(np.maximum(w[:-1], 0), w[-1])


def _scores(batches: Iterator[pa.RecordBatch], automaton: Automaton, weights: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            found = hit_features(chunk, automaton)
            names = [name for name in batch.schema.names if name != "text"]
            kept = [batch.column(name).slice(chunk.first, len(chunk)) for name in names]
            if weights is None:
                value = pa.ListArray.from_arrays(np.arange(len(chunk) + 1, dtype=np.int32) * N_FEATURES, found.reshape(-1))
            else:
                value = pa.array(1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30))))
            yield pa.RecordBatch.from_arrays([*kept, value], [*names, "value"])


def score_toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Score every whole text from 0 to 1 (higher: labels.toxic = 1 is likelier): columns doc_id, score.

    The lexicon comes from all given labelled documents, so that it also has the words of
    rare languages; its weights from at most ``most`` of them per label value.
    Texts without hits, null and empty ones included, share the lowest score.
    Without labels the lexicon is empty. Repeated rows get equal scores.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    known = labels.select("doc_id", F.col("toxic").alias("label")).where("label in (0, 1)").dropDuplicates(["doc_id"])
    automaton = build_automaton(learn_lexicon(documents.select("doc_id", "text").join(known, "doc_id").dropDuplicates(["doc_id"])))
    sample = labelled_sample(documents, labels, "toxic", most)
    rows = sample.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        lambda batches: _scores(batches, automaton, None), f"doc_id {id_type}, label int, value array<double>"
    ).collect()
    weights = PRIOR
    if rows:
        target = np.array([r.label for r in rows])
        shares = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
        weight = {k: n / max(1, (target == k).sum()) for k, n in shares.items()}
        weights = fit_weights(np.array([r.value for r in rows]), target, np.array([weight[t] for t in target]))
    scored = documents.select("doc_id", "text").mapInArrow(lambda batches: _scores(batches, automaton, weights), f"doc_id {id_type}, value double")
    return scored.withColumnRenamed("value", "score")
