"""What each quality filter removes, for every order in which the filters can run.

Each document has a failure mask: one bit per filter that it fails. The masks of a
part of the corpus, with their document counts, become a decision diagram. Its
levels are the filters in their order of use. Exchanging two neighbouring levels
gives the diagram of another order, and such exchanges reach all orders. The path on
which every filter is passed then tells what each step removes and keeps, without
looking at documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalty_lens.llm.words import Chunk, find_words, hash_words, text_chunks

#: Bit k of a mask belongs to the k-th letter. A: short; B: repetitive; C: many capitals; D: holds symbols; E: a copy.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
COUNTS = ["docs", "good", "toxic"]


class Diagram:
    """A decision diagram with counts. Every path asks all filters, in one order; equal parts are stored once."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self._index: dict[tuple, int] = {}
        self._branches: list[tuple[int, int] | None] = []
        self.totals: list[tuple[int, ...]] = []
        none = (0,) * len(next(iter(counts.values())))
        level = [self._leaf(counts.get(mask, none)) for mask in range(2**filters)]
        while len(level) > 1:
            # The last filter left has the highest bit: masks without it are the first half.
            half = len(level) // 2
            level = [self._node(a, b) for a, b in zip(level[:half], level[half:])]
        self.root = level[0]

    def _store(self, key: tuple, branches: tuple[int, int] | None, total: tuple[int, ...]) -> int:
        if key not in self._index:
            self._index[key] = len(self.totals)
            self._branches.append(branches)
            self.totals.append(total)
        return self._index[key]

    def _leaf(self, total: tuple[int, ...]) -> int:
        return self._store(("leaf", *total), None, total)

    def _node(self, passed: int, failed: int) -> int:
        total = tuple(map(sum, zip(self.totals[passed], self.totals[failed])))
        return self._store((passed, failed), (passed, failed), total)

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: int, level: int) -> int:
        passed, failed = self._branches[node]
        if level:
            return self._node(self._swapped(passed, level - 1), self._swapped(failed, level - 1))
        (no_failure, second_fails), (first_fails, both_fail) = self._branches[passed], self._branches[failed]
        return self._node(self._node(no_failure, first_fails), self._node(second_fails, both_fail))

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Along the path that passes every filter: what is kept and what is removed at each level."""
        node = self.root
        while self._branches[node]:
            node, failed = self._branches[node]
            yield self.totals[node], self.totals[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places at which to exchange neighbours, one after another, to see every order of ``n`` items once."""
    if n < 2:
        return
    others, leftwards = neighbour_swaps(n - 1), True
    while True:
        yield from reversed(range(n - 1)) if leftwards else range(n - 1)
        place = next(others, None)
        if place is None:
            return
        yield place + leftwards
        leftwards = not leftwards


def _audit(masks: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by mask."""
    counts = {int(r.mask): (int(r.docs), int(r.good), int(r.toxic)) for r in masks.itertuples()}
    # The first diagram asks the filters as they are listed.
    diagram, order, rows = Diagram(counts, len(filters)), list(filters), []
    for place in [None, *neighbour_swaps(len(filters))]:
        if place is not None:
            diagram.swap(place)
            order[place], order[place + 1] = order[place + 1], order[place]
        for step, (kept, removed) in enumerate(diagram.steps(), 1):
            rows.append(("".join(order), step, order[step - 1], kept[0], *removed))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    # The first step removes all that fail its filter, the last one those that fail nothing else.
    failing = steps[steps.step == 1].groupby("filter").removed.first()
    steps["redundant"] = steps["filter"].map(failing) - steps.removed
    steps["unique_fails"] = steps["filter"].map(steps[steps.step == len(filters)].groupby("filter").removed.first())
    steps["shapley"] = steps.groupby("filter").removed.transform("sum")
    return steps.assign(part=masks.part.iloc[0])


def audit_filter_orders(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every filter order keeps and removes.

    ``masks`` has part, mask (bit k set: fails the k-th filter of ``filters``), docs,
    good and toxic (numbers of documents, of good and of toxic ones). Returns one row
    per part, filter_order and step, with document counts: kept after the step,
    removed by it, redundant (fail the step's filter, removed earlier), unique_fails
    (fail no other filter), good_lost and toxic_lost (good and toxic ones removed),
    and shapley (removed by this filter, summed over all orders). A part has at most
    2^n rows after grouping, however many documents it holds. No rows, no result.
    """
    counts = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    columns = ["step int", "kept bigint", "removed bigint", "redundant bigint", "unique_fails bigint", "good_lost bigint", "toxic_lost bigint"]
    schema = ", ".join(["part string", "filter_order string", *columns, "shapley bigint"])
    names = [c.split()[0] for c in schema.split(", ")]
    return counts.groupBy("part").applyInPandas(lambda frame: _audit(frame, filters)[names], schema)


def _text_mask(chunk: Chunk) -> np.ndarray:
    """Bits of the filters that look at one text alone."""
    rows, words = len(chunk), find_words(chunk)
    hashes = hash_words(chunk.data, words)
    order = np.lexsort((hashes, words.row))
    hashes, row = hashes[order], words.row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    count, distinct = words.per_row(rows), np.bincount(row[new], minlength=rows)

    def per_text(found: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(found)])
        return np.diff(sums[chunk.offsets])

    capitals = per_text((chunk.data >= ord("A")) & (chunk.data <= ord("Z")))
    points = per_text((chunk.data & 0xC0) != 0x80)
    symbols = per_text(np.isin(chunk.data, np.frombuffer(SYMBOLS, np.uint8)))
    failures = [count < 200, 100 * distinct < 50 * count, 100 * capitals > 3 * points, symbols > 0]
    return sum(fails.astype(np.int32) << k for k, fails in enumerate(failures))


def _mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            kept = [batch.column(c).slice(chunk.first, len(chunk)) for c in ("doc_id", "part", "digest")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(_text_mask(chunk), pa.int32())], ["doc_id", "part", "digest", "mask"])


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Document counts by part and failure mask, the input of ``audit_filter_orders``.

    A part is a value of ``lang``; null is the empty string. A null text is empty.
    Filter E fails if a document with a smaller id has the same text anywhere in the
    table; rows repeated under one id are not copies of each other, and a row without
    an id is neither a copy nor an original. A document is good or toxic if any of
    its labels says so. Copies are counted per task before they move, so a text held by a
    third of all rows is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    read = read.mapInArrow(_mask_batches, f"doc_id {id_type}, part string, digest binary, mask int")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = read.join(known, "doc_id", "left").select(*read.columns, *marks).groupBy(*read.columns, "good", "toxic").agg(F.count(F.lit(1)).alias("n"))

    # Few rows remain per text: one for each part and label it occurs with.
    kinds = rows.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
    )
    original = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    fresh = F.col("unnamed") + F.coalesce(F.when(original, F.col("first.n")), F.lit(0))
    both = kinds.withColumn("fresh", fresh).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("mask", F.col("fresh").alias("docs")),
            F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("fresh")).alias("docs")),
        )),
    )
    return both.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), *[F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )
