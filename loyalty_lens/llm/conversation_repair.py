"""Cheapest repair of conversations whose turns are missing, repeated or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns arrive sorted within their conversation, and one
pass decides on keeping, relabelling, deleting and inserting turns. For each of four
situations (nothing yet, after a system, user or assistant turn) only the cheapest way
to reach it is carried on, together with a running checksum of its result. What was
decided at each turn takes eight bytes and goes to disk in long conversations,
so memory doesn't grow with them.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, RELABEL: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each situation, and where that leads.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The next turn that can be inserted or relabelled: an assistant after a user, else a user.
NEXT = {state: ASSISTANT if state == USER else USER for state in FOLLOWS}

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: Bytes of decisions a conversation keeps in memory before they go to disk.
SPILL_BYTES = 1 << 20


@lru_cache(maxsize=None)
def _ways(initial: str, doomed: bool, truncated: bool) -> tuple[tuple[int, int, str, int], ...]:
    """All ways to deal with a turn: situation before, situation after, edits, cost. At most two turns are inserted before it."""
    ways = []
    for before in FOLLOWS:
        state, edits, cost = before, "", 0
        for _ in range(3):
            ways.append((before, state, edits + DELETE, cost + COST[DELETE]))
            if not doomed:
                left = cost + TRUNCATED_COST * truncated
                ways.append((before, NEXT[state], edits + RELABEL, left + COST[RELABEL]))
                if initial in FOLLOWS[state]:
                    ways.append((before, FOLLOWS[state][initial], edits + KEEP, left))
            state, edits, cost = NEXT[state], edits + INSERT, cost + COST[INSERT]
    return tuple(ways)


@lru_cache(maxsize=1 << 16)
def _step(reached: tuple[tuple[int, int], ...], kind: tuple[str, bool, bool]) -> tuple:
    """The cheapest way to each situation after a turn of this kind.

    ``reached`` lists (situation, extra cost over the cheapest), those whose edits so far
    come first in the alphabet before the others. Of equally cheap ways the one whose
    edits come first wins. Edits of different situations always differ before
    either ends, so their order never changes later.
    """
    place = {state: (rank, cost) for rank, (state, cost) in enumerate(reached)}
    best: dict[int, tuple] = {}
    for before, after, edits, cost in _ways(*kind):
        if before in place:
            rank, so_far = place[before]
            best[after] = min(best.get(after, (1 << 30,)), (so_far + cost, rank, edits, before))
    cheapest = min(way[0] for way in best.values())
    ordered = sorted((rank, edits, after, cost - cheapest, before) for after, (cost, rank, edits, before) in best.items())
    return cheapest, tuple((after, cost) for _, _, after, cost, _ in ordered), tuple((after, before, edits) for _, edits, after, _, before in ordered)


def _final_inserts(state: int) -> str:
    return "" if state in COMPLETE else INSERT * (2 if state == SYSTEM else 1)


#: Decisions are stored as two bytes per situation: the one before, and the number of these edits.
_EDITS = [INSERT * n + last for n in range(3) for last in (KEEP, RELABEL, DELETE)]


class Conversation:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.cost, self.reached = 0, ((START, 0),)
        self.sums = {START: (hashlib.sha256(), 0)}
        self.decisions = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.distinct, self.before = 0, None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in SENTENCE_ENDS else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct = turn, self.distinct + 1

        added, self.reached, chosen = _step(self.reached, (initial, fault in ("blank", "duplicate"), fault == "truncated"))
        self.cost += added
        entry, sums = bytearray(8), {}
        for after, before, edits in chosen:
            entry[2 * after : 2 * after + 2] = before, _EDITS.index(edits)
            sums[after] = self._written(before, edits, role, text)
        self.sums = sums
        self.decisions.write(entry)

    def _written(self, state: int, edits: str, role: str = "", text: str = "") -> tuple:
        """The checksum, and the number of turns in it, after these edits."""
        checksum, turns = self.sums[state]
        checksum = checksum.copy()
        for edit in edits:
            if edit == DELETE:
                continue
            state = NEXT[state] if edit != KEEP else state
            line = f"{role if edit == KEEP else ROLES[state]}:{'' if edit == INSERT else text}"
            checksum.update(f"{chr(10) * (turns > 0)}{line}".encode())
            turns += 1
        return checksum, turns

    def finish(self) -> dict:
        """Counts, cost, edits and checksum of the cheapest complete repair."""
        ends = [
            (cost + COST[INSERT] * len(_final_inserts(state)), rank, _final_inserts(state), state)
            for rank, (state, cost) in enumerate(self.reached)
        ]
        cost, _, inserts, state = min(ends)
        checksum, _ = self._written(state, inserts)
        if self.first_turn is not None:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct
        return {**self.counts, "cost": self.cost + cost, "audit": self._edits(state) + inserts, "repaired_sha256": checksum.hexdigest()}

    def _edits(self, state: int) -> str:
        """Follow the stored decisions from the last turn to the first, a block at a time."""
        end, parts = self.decisions.tell(), []
        while end:
            start = max(0, end - SPILL_BYTES)
            self.decisions.seek(start)
            block, edits = self.decisions.read(end - start), []
            for at in range(len(block) - 8, -1, -8):
                edits.append(_EDITS[block[at + 2 * state + 1]])
                state = block[at + 2 * state]
            parts.append("".join(reversed(edits)))
            end = start
        self.decisions.close()
        return "".join(reversed(parts))


def _with_text_ids(turns: DataFrame) -> DataFrame:
    """Numbers as text, as a pandas column of whole numbers with nulls would round them."""
    return turns.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _repair_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation. The last conversation of a batch goes on in the next one."""
    current, conversation = None, None
    for batch in batches:
        done = []
        for key, turn, role, text, copy in zip(batch.conv_id, batch.turn, batch.role, batch.text, batch["copy"]):
            if conversation is None or key != current:
                if conversation:
                    done.append({"conv_id": current, **conversation.finish()})
                current, conversation = key, Conversation()
            conversation.add(None if turn is None else int(turn), role, text, copy > 0)
        if done:
            yield pd.DataFrame(done)
    if conversation:
        yield pd.DataFrame([{"conv_id": current, **conversation.finish()}])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, nulls first, then by role and text. Null roles and
    texts count as one space. Roles are told apart by their first letter: s, u or a.
    Deleting a turn costs 4, relabelling it as user or assistant 3, inserting an empty
    one 3, and leaving a truncated one 3; blank and repeated turns must go. Of equally
    cheap repairs the one whose edits come first in the alphabet is taken.

    Returns per conv_id: gaps (missing turn numbers), blank, duplicate, truncated (turns
    by their first fault: no text; role and text seen before; no sentence end), illegal
    (neighbours with roles that can't follow each other), cost, audit (the edits: Keep,
    Relabel, Delete, Insert by initial) and repaired_sha256 (checksum of the repaired ``role:text``
    lines). Turns without a conv_id are one conversation. No turns, no result. Other
    columns are ignored.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    # The numbering of copies needs no second shuffle, as equal turns of a conversation are already together.
    same = Window.partitionBy("conv_id", "content").orderBy("turn")
    dealt = _filled(turns).repartition("conv_id").withColumn("content", content)
    dealt = dealt.withColumn("copy", F.row_number().over(same) - 1).drop("content")
    ordered = _with_text_ids(dealt.sortWithinPartitions("conv_id", "turn", "role", "text", "copy"))
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    repairs = ordered.mapInPandas(_repair_batches, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return repairs.withColumn("conv_id", F.col("conv_id").cast(id_type))


def _apply_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns. Each conversation starts with a row that holds its edits."""
    key, edits, at, state, position = None, "", 0, START, 0
    for batch in batches:
        out = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal position
            out.append((key, position, role, text, edit))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at : at + 1] == INSERT:
                state, at = NEXT[state], at + 1
                put(ROLES[state], "", INSERT)

        for conv_id, role, text, audit in zip(batch.conv_id, batch.role, batch.text, batch.audit):
            if audit is not None:
                key, edits, at, state, position = conv_id, audit, 0, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == KEEP:
                state = FOLLOWS[state][role[:1]]
                put(role, text, KEEP)
            elif edit == RELABEL:
                state = NEXT[state]
                put(ROLES[state], text, RELABEL)
            if INSERT * (len(edits) - at) == edits[at:]:
                insert()
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and edit (K, R or I) of each turn.

    ``repairs`` is what ``repair_conversations`` returned for the same turns.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", "audit").withColumns({c: F.lit(None) for c in ("turn", "role", "text")})
    both = _filled(turns).unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    ordered = _with_text_ids(both.sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text"))
    repaired = ordered.mapInPandas(_apply_batches, "conv_id string, position bigint, role string, text string, edit string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(id_type))
