"""Find license notices by an exact containment join with notice templates.

A notice is found where a run of words, up to twice as long as a template, holds at least
85% of the template's different words. Template words are ordered by how many documents
have them, rarest first. A matching run must hold one of a template's first few words
in that order, so only the surroundings of those words are looked at. If that word is
the rarest one there, all other shared words come later in the order; where too few of these
are near, no run can match. What remains is checked word by word, for every beginning
of a run, so a notice is found wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.words import LOWER, NOT_ALPHANUMERIC, Chunk, Words, find_words, hash_words, text_chunks

CONTAINMENT = 0.85
#: A run may be this many times as long as its template, so that other words can stand in between.
ROOM = 2

#: Phrases that name a license wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common notices: their opening sentences, which texts often quote alone, and whole paragraphs.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at unless required by applicable law or agreed to in writing "
        "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer redistributions in binary form must "
        "reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    (
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a "
        "particular purpose see the gnu general public license for more details",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    (
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of "
        "the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, find_words(Chunk(0, data, np.array([0, len(data)])), NOT_ALPHANUMERIC))


def _read(chunk: Chunk) -> tuple[Words, np.ndarray]:
    data = LOWER[chunk.data]
    words = find_words(Chunk(chunk.first, data, chunk.offsets), NOT_ALPHANUMERIC)
    return words, hash_words(data, words)


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hashes(text) for _, text in TEMPLATES]))


def _positions(hashes: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Where each hash stands in a sorted list, or -1."""
    at = np.minimum(np.searchsorted(sorted_values, hashes), len(sorted_values) - 1)
    return np.where(sorted_values[at] == hashes, at, -1)


def word_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many documents each template word stands, over all documents. Tasks send one row a template word."""
    vocabulary = _vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words, hashes = _read(chunk)
                at = _positions(hashes, vocabulary)
                known = at >= 0
                seen = np.unique(words.row[known] * len(vocabulary) + at[known])
                totals += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(totals)], ["word", "documents"])

    counted = documents.select("text").mapInArrow(run, "word bigint, documents bigint").groupBy("word").agg(F.sum("documents").alias("n"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counted.collect():
        frequency[row.word] = row.n
    return frequency


class TemplateIndex:
    """The words of every template from the rarest on, and how to find runs that hold enough of them."""

    def __init__(self, frequency: np.ndarray):
        self.vocabulary = _vocabulary()
        rank = np.argsort(np.argsort(frequency, kind="stable"))
        #: Place of each vocabulary word in each template's order, or -1; the last column stands for all other words.
        self.place = np.full((len(TEMPLATES), len(self.vocabulary) + 1), -1)
        self.sizes, self.widths = [], []
        for t, (_, text) in enumerate(TEMPLATES):
            hashes = _hashes(text)
            own = np.unique(_positions(hashes, self.vocabulary))
            self.place[t, own[np.argsort(rank[own])]] = np.arange(len(own))
            self.sizes.append(len(own))
            self.widths.append(ROOM * len(hashes))

    def matches(self, words: Words, hashes: np.ndarray, rows: int) -> list[tuple[int, int, int, float]]:
        """(row, template, first word, containment) of the best run of each notice; runs of one template don't overlap."""
        at, found = _positions(hashes, self.vocabulary), []
        seen = np.bincount(at + 1, minlength=len(self.vocabulary) + 1)[1:] > 0
        ends = np.cumsum(words.per_row(rows))
        starts = ends - words.per_row(rows)
        for t, (size, width) in enumerate(zip(self.sizes, self.widths)):
            needed = int(np.ceil(CONTAINMENT * size - 1e-9))
            # A run that lacks all words of the prefix has too few of the others.
            prefix = size - needed + 1
            if not (seen & (self.place[t, :-1] >= 0) & (self.place[t, :-1] < prefix)).any():
                continue
            place = self.place[t, at]
            hits = np.flatnonzero((place >= 0) & (place < prefix))
            low, high = np.maximum(hits - width + 1, starts[words.row[hits]]), np.minimum(hits + width, ends[words.row[hits]])
            possible = np.zeros(len(hits), bool)
            for p in np.unique(place[hits]):
                later = np.concatenate([[0], np.cumsum(place > p)])
                possible |= (place[hits] == p) & (later[high] - later[low] + 1 >= needed)
            best: dict[int, list] = {}
            chosen = np.flatnonzero(possible)
            for part in np.array_split(chosen, 1 + len(chosen) * width // 500_000):
                begin, share = self._best_runs(place, low[part], high[part], size, width)
                for row, first, value in zip(words.row[hits[part]], begin - starts[words.row[hits[part]]], share):
                    if value >= CONTAINMENT - 1e-9:
                        runs = best.setdefault(int(row), [])
                        if not runs or first >= runs[-1][0] + width:
                            runs.append((int(first), float(value)))
                        elif value > runs[-1][1]:
                            runs[-1] = (int(first), float(value))
            found += [(row, t, first, value) for row, runs in best.items() for first, value in runs]
        return found

    @staticmethod
    def _best_runs(place: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the runs of ``width`` words within each range: where the one with most template words begins, and its share of them."""
        cells = low[:, None] + np.arange(2 * width - 1)
        near = np.where(cells < high[:, None], place[np.minimum(cells, len(place) - 1)], -1)
        held = np.zeros((len(low), width), np.int32)
        for word in range(size):
            upto = np.zeros((len(low), 2 * width), np.int32)
            np.cumsum(near == word, axis=1, out=upto[:, 1:])
            held += upto[:, width:] > upto[:, :width]
        first = held.argmax(axis=1) if len(low) else np.zeros(0, int)
        return low + first, held[np.arange(len(low)), first] / size


_MATCH = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())])


def find_licenses(documents: DataFrame) -> DataFrame:
    """License phrases and notices of every whole text.

    Returns doc_id, n_words, n_base (places of a phrase), first_word and last_word
    (first and last place, counted in words; null without any), base_labels,
    labels (notices too), score (the best containment; 1 with a phrase) and notices:
    label, first word and containment of each notice. Null and empty texts
    have no words. Repeated rows get equal results.
    """
    index = TemplateIndex(word_frequencies(documents))
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words, hashes = _read(chunk)
                n = len(chunk)
                counts = words.per_row(n)
                places: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for phrase, label in phrases:
                    at = np.flatnonzero(hashes == phrase[0])
                    at = at[at + len(phrase) <= len(hashes)]
                    for k in range(1, len(phrase)):
                        at = at[(hashes[at + k] == phrase[k]) & (words.row[at + k] == words.row[at])]
                    for k in at:
                        row = int(words.row[k])
                        places.setdefault(row, []).append(int(k))
                        base.setdefault(row, set()).add(label)
                first = np.cumsum(counts) - counts
                notices: list[list[dict]] = [[] for _ in range(n)]
                for row, template, begin, share in index.matches(words, hashes, n):
                    notices[row].append({"label": TEMPLATES[template][0], "first_word": begin, "containment": share})
                labels = [",".join(sorted(base.get(i, set()) | {m["label"] for m in notices[i]})) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(chunk.first, n), pa.array(counts.astype(np.int64)),
                        pa.array([len(places.get(i, ())) for i in range(n)], pa.int64()),
                        pa.array([min(places[i]) - int(first[i]) if i in places else None for i in range(n)], pa.int64()),
                        pa.array([max(places[i]) - int(first[i]) if i in places else None for i in range(n)], pa.int64()),
                        pa.array([",".join(sorted(base.get(i, ()))) for i in range(n)]), pa.array(labels),
                        pa.array([1.0 if i in places else max((m["containment"] for m in notices[i]), default=0.0) for i in range(n)]),
                        pa.array(notices, pa.list_(_MATCH)),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, notices array<struct<label:string,first_word:bigint,containment:double>>"
    )
