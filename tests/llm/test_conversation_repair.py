"""Conversation repair against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from loyalty_lens.llm import conversation_repair
from loyalty_lens.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, copy int, audit string"
ROLES = {"u": "user", "a": "assistant"}


def _turns(spark, rows):
    return spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)


def _in_order(rows):
    filled = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def _brute_force(rows) -> tuple[int, str, str]:
    """The cheapest edits, first in the alphabet, among all that leave a well-formed conversation."""
    rows, seen, options = _in_order(rows), set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        ways = [(4, "D", [])]
        if said and (role, text) not in seen:
            extra = 3 * (said[-1] not in ".!?")
            ways += [(extra, "K", [(role, text)]), *((3 + extra, "R", [(r, text)]) for r in ROLES.values())]
        seen.add((role, text))
        options.append(ways)
    gaps = [(3 * len(new), "I" * len(new), [(ROLES[r], "") for r in new]) for new in ("", "u", "a", "ua", "au")]
    steps = [gaps, *itertools.chain.from_iterable((ways, gaps) for ways in options)]
    best = None
    for chosen in itertools.product(*steps):
        turns = [turn for _, _, new in chosen for turn in new]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            lines = "\n".join(f"{role}:{text}" for role, text in turns)
            key = (sum(cost for cost, _, _ in chosen), "".join(edits for _, edits, _ in chosen), lines)
            best = min(best or key, key)
    return best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


def test_equals_trying_all_edits(spark):
    draw, conversations = random.Random(8), {}
    for k in range(120):
        conversations[k] = [
            (draw.choice([None, 0, 1, 2, 2, 5]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(["Yes.", "Why?", "cut off", "", None, "Fine! \n"]))
            for _ in range(draw.randint(1, 3))
        ]
    turns = _turns(spark, [(k, *row) for k, rows in conversations.items() for row in rows])
    repairs = repair_conversations(turns)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repairs.collect()}
    assert found == {k: _brute_force(rows) for k, rows in conversations.items()}
    repaired = {k: [] for k in conversations}
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    assert {k: hashlib.sha256("\n".join(lines).encode()).hexdigest() for k, lines in repaired.items()} == {k: f[2] for k, f in found.items()}


def test_counts_of_faults(spark):
    rows = [
        (1, 3, "user", "Hello."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 8, "user", "\n"), (1, None, "system", "no end"),
        (2**60 + 1, 5, None, None), (None, None, "user", "A turn without a conversation."), (None, 2, "assistant", "Another one."),
    ]
    found = {r.conv_id: tuple(r)[1:7] for r in repair_conversations(_turns(spark, rows)).collect()}
    assert found == {1: (3, 1, 1, 1, 1, 11), 2**60 + 1: (0, 1, 0, 0, 0, 4), None: (0, 0, 0, 0, 0, 0)}
    assert repair_conversations(_turns(spark, []).limit(0)).collect() == []


def test_long_conversations_spill_and_cross_batches(spark, monkeypatch):
    # With 25,000 turns the conversation spans several batches and its decisions go to disk.
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 4096)
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Line {k}.") for k in range(25_000) if k != 12_345]
    found = repair_conversations(_turns(spark, rows)).first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 3)
    assert found.audit == "K" * 12_345 + "I" + "K" * 12_654
