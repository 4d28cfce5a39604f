"""Repaired conversations against a search that keeps the best edits for every state, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retailflow.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """The summary of one conversation, worked out forwards over whole edit strings."""
    turns = [(t, r or "", x or "") for t, r, x in sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0))]
    numbers = {t for t, _, _ in turns if t is not None}
    counts, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    best = {"": (0, "", ())}

    def insert(states):
        for _ in range(4):
            for state, (cost, audit, said) in list(states.items()):
                new = NEXT[state]
                offer = (cost + 2, audit + "I", (*said, f"{NAMES[new]}:"))
                states[new] = min(states.get(new, offer), offer)
        return states

    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        after = {}
        for state, (cost, audit, said) in insert(best).items():
            offers = [(state, (cost + 3, audit + "D", said))]
            if fault not in ("blank", "duplicate"):
                extra, new = int(fault == "truncated"), NEXT[state]
                if role[:1] == new or (role[:1] == "s" and state == ""):
                    offers.append((role[:1], (cost + extra, audit + "K", (*said, f"{role}:{text}"))))
                offers.append((new, (cost + extra + 2, audit + "R", (*said, f"{NAMES[new]}:{text}"))))
            for new, offer in offers:
                after[new] = min(after.get(new, offer), offer)
        best = after
    cost, audit, said = min(v for k, v in insert(best).items() if k in ("", "a"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


def make_turns(seed, conversations, longest):
    rng = random.Random(seed)
    texts = [None, "", " \n", "Yes.", "No!  ", "well", "é😀?", "a.b"] + [f"text {i}." for i in range(30)]
    roles = ["user", "assistant"] * 5 + ["system", None, "tool"]
    rows = []
    for conv in [None, *range(conversations)]:
        turn = 0
        for i in range(rng.randint(1, longest)):
            turn += rng.choice([0, 1, 1, 1, 2])
            role = roles[i % 2] if rng.random() < 0.6 else rng.choice(roles)
            rows.append((conv, None if rng.random() < 0.03 else turn, role, rng.choice(texts), "x"))
    return rows


@pytest.mark.parametrize("seed,conversations,longest,chunk_rows", [(1, 300, 12, turn_repair.CHUNK_ROWS), (2, 3, 900, 40)])
def test_repairs_are_the_cheapest(spark, seed, conversations, longest, chunk_rows):
    rows = make_turns(seed, conversations, longest)
    edits = turn_repair.repair(spark.createDataFrame(rows, TURNS).coalesce(1), chunk_rows)
    got = {r[0]: tuple(r[1:]) for r in turn_repair.summarize(edits).collect()}
    expected = {conv: plain_repair([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert got == expected


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Who?", ""), (1, 2, "assistant", "Me", ""), (1, 2, "assistant", "Me", "")]
    edits = turn_repair.repair(spark.createDataFrame(rows, TURNS).coalesce(1)).orderBy("place", "step").collect()
    left = [(r.role, r.text) for r in edits if r.edit != "delete"]
    assert [r.edit for r in edits] == ["keep", "insert", "keep", "keep", "delete"]
    assert left == [("user", "Hi."), ("assistant", ""), ("user", "Who?"), ("assistant", "Me")]
    assert [r.fault for r in edits] == [None, None, None, "truncated", "duplicate"]


def test_no_turns_give_no_edits(spark):
    edits = turn_repair.repair(spark.createDataFrame([], TURNS))
    assert edits.count() == 0 and turn_repair.summarize(edits).count() == 0
