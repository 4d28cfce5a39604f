"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn and then user and
assistant turns in pairs, or nothing at all. Turns may be kept, given another
role, deleted or inserted, each at a price. The cheapest repair is a shortest
path through the turns with four states: nothing said yet, or the role that
spoke last. Working backwards, every gap between turns has a vector with the
least cost from each state to the end (a Viterbi pass).

Turns lie in chunks, so a conversation of any length is worked on in parallel.
A chunk in the middle of one does not know the vector at its right edge and
starts from a guess. Which edit is best only depends on differences within a
vector, and these forget a wrong start after a few turns. A chunk whose guess
differs from its right neighbour's result by more than a constant runs again, until
none does. With all vectors stitched together, edits are chosen from left to
right: of equally cheap repairs the one whose edit letters sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import in_small_batches
from retailflow.llm.text import BLANKS
from retailflow.sources.staging import stage

CHUNK_ROWS = 200_000
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # prices; the last is that of a turn that stays although it breaks off
ROLES = {"s": "system", "u": "user", "a": "assistant"}
STATES = "-sua"  # nothing yet, or the initial of the last role
FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}  # the role that may be put after each state
FAULTS = ("blank", "duplicate", "truncated")
Costs = tuple[int, ...]  # by state, less the smallest of them


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in STATES:
        costs = [min(c, INSERT + costs[STATES.index(FOLLOWS[q])]) for q, c in zip(STATES, costs)]
    return costs


def _level(costs: list[float]) -> Costs:
    return tuple(int(c - min(costs)) for c in costs)


AT_END = _level(_with_inserts([0, float("inf"), float("inf"), 0]))


@lru_cache(maxsize=None)
def _options(turn: str, after: Costs, state: str) -> dict[str, tuple[float, str, str]]:
    """What can be done with a turn: letter -> (cost to the end, step, next state).

    ``turn`` is its role's initial and ``-`` if it must go, ``~`` if it breaks off, else a dot.
    """
    role, condition = turn
    out = {"D": (DELETE + after[STATES.index(state)], "D", state)}
    if condition != "-":
        extra = CUT_OFF * (condition == "~")
        new = FOLLOWS[state]
        if role == new or (role == "s" and state == "-"):
            out["K"] = (extra + after[STATES.index(role)], "K", role)
        out["R"] = (RELABEL + extra + after[STATES.index(new)], f"R{new}", new)
    return out


@lru_cache(maxsize=None)
def _before(turn: str, after: Costs) -> tuple[Costs, int]:
    """The costs in the gap before a turn, given those after it, and the constant taken off."""
    costs = _with_inserts([min(cost for cost, _, _ in _options(turn, after, q).values()) for q in STATES])
    return _level(costs), int(min(costs))


def cost_before(turn: str, after: Costs) -> Costs:
    return _before(turn, after)[0]


@lru_cache(maxsize=None)
def steps_at(turn: str, after: Costs, state: str) -> tuple[str, str]:
    """The steps from the gap before a turn to the one after it, blank-separated, and the state then."""
    costs, least = _before(turn, after)
    steps = []
    while True:
        here = costs[STATES.index(state)] + least
        new = FOLLOWS[state]
        choices = _options(turn, after, state) | {"I": (INSERT + costs[STATES.index(new)] + least, f"I{new}", new)}
        letter = min(k for k, (cost, _, _) in choices.items() if cost == here)
        _, step, state = choices[letter]
        steps.append(step)
        if letter != "I":
            return " ".join(steps), state


def steps_at_end(state: str) -> str:
    """What must be inserted after the last turn."""
    steps = []
    while AT_END[STATES.index(state)]:
        state = FOLLOWS[state]
        steps.append(f"I{state}")
    return " ".join(steps)


def _in_order(turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Turns with ``place``, a number that grows with conversation, turn and order in the table; staged in that order."""
    spark = turns.sparkSession
    chunks = max(-(-turns.count() // chunk_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_first(), "_line"]
    ranged = plain.withColumn("_line", F.monotonically_increasing_id()).repartitionByRange(chunks, *order).sortWithinPartitions(*order)
    return stage(ranged.drop("_line").withColumn("place", F.monotonically_increasing_id()), "turns")[0]


def _fault(text: Column, first: Column) -> Column:
    """The first fault of a turn, or null."""
    said = F.rtrim(text, F.lit(BLANKS))
    blank = F.length(said) == 0
    return F.when(blank, FAULTS[0]).when(~first, FAULTS[1]).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), FAULTS[2])


def _marked(turns: DataFrame) -> DataFrame:
    """(place, chunk, conv_id, fault, mark) per turn; ``mark`` is all that the costs depend on.

    The first of equal turns is found by a grouped minimum and joined on
    ``place``, which no two turns share, so a text that fills a conversation is no hot key.
    """
    same = turns.groupBy("conv_id", "role", F.sha2("text", 256).alias("_text")).agg(F.min("place").alias("place"))
    rows = turns.join(same.select("place", F.lit(True).alias("_first")), "place", "left")
    fault = _fault(F.col("text"), F.col("_first").isNotNull())
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*ROLES), initial).otherwise("?")
    state = F.when(F.col("fault").isin(*FAULTS[:2]), "-").when(F.col("fault").isNotNull(), "~").otherwise(".")
    chunk = F.shiftright("place", 33).cast("int").alias("chunk")  # monotonically_increasing_id has the partition there
    return rows.withColumn("fault", fault).select("place", chunk, "conv_id", "fault", F.concat(role, state).alias("mark"))


class Edges:
    """Where conversations are cut by chunks: one small entry per chunk, and what is known there."""

    def __init__(self, marks: DataFrame):
        ends = marks.groupBy("chunk").agg(
            F.min_by(F.struct("conv_id"), "place").alias("first"), F.max_by(F.struct("conv_id", "mark"), "place").alias("last")
        )
        # One row per chunk.
        self.chunks = sorted(ends.collect(), key=lambda r: r.chunk)
        self.next = {a.chunk: b.chunk for a, b in zip(self.chunks, self.chunks[1:]) if a.last.conv_id == b.first.conv_id}
        self.whole = {r.chunk for r in self.chunks if r.first.conv_id == r.last.conv_id}
        self.role_before = {self.next[r.chunk]: r.last.mark[0] for r in self.chunks if r.chunk in self.next}
        self.costs: dict[int, Costs] = {}  # at the right edge of each chunk that ends inside a conversation
        self.states: dict[int, str] = {}  # at the left edge of each chunk that starts inside one


def _pieces(marks: DataFrame, edges: Edges, chunks: set[int], side: str) -> DataFrame:
    """The turns of the first or last conversation of some chunks: only what a cut runs through."""
    ends = [(r.chunk, r[side].conv_id) for r in edges.chunks if r.chunk in chunks]
    key = marks.schema["conv_id"].dataType.simpleString()
    cut = marks.sparkSession.createDataFrame(ends, f"_chunk int, _conv {key}")
    match = (F.col("chunk") == F.col("_chunk")) & F.col("conv_id").eqNullSafe(F.col("_conv"))
    return marks.join(F.broadcast(cut), match, "left_semi").select("chunk", "place", "mark")


def _settle_costs(marks: DataFrame, edges: Edges) -> None:
    """Find the cost vector at each cut, from guesses that are run again until they hold."""
    cut = set(edges.next.values())
    guess = {c: AT_END for c in cut}  # right for chunks in which the conversation ends
    old: dict[int, tuple[Costs, Costs]] = {}  # per chunk, the last start and result
    todo = cut
    while todo:
        start = {c: (guess[c], old.get(c)) for c in todo}

        def run(piece: pd.DataFrame) -> pd.DataFrame:
            chunk = int(piece["chunk"].iloc[0])
            costs, earlier = start[chunk]
            other = earlier[0] if earlier else None
            for mark in piece.sort_values("place", ascending=False)["mark"]:
                costs = cost_before(mark, costs)
                if other:
                    other = cost_before(mark, other)
                    if other == costs:  # the rest is as before, but for a constant
                        costs = earlier[1]
                        break
            return pd.DataFrame({"chunk": [chunk], "costs": [costs]})

        found = _pieces(marks, edges, todo, "first").groupBy("chunk").applyInPandas(run, "chunk int, costs array<int>").collect()
        old |= {r.chunk: (guess[r.chunk], tuple(r.costs)) for r in found}
        guess |= {c: old[edges.next[c]][1] for c in cut & edges.whole if c in edges.next}
        todo = {c for c in cut if guess[c] != old[c][0]}
    edges.costs = {c: old[after][1] for c, after in edges.next.items()}


def _settle_states(marks: DataFrame, edges: Edges) -> None:
    """Find the state at each cut: every chunk tells where each state at its left edge leads, and these are chained."""
    if not edges.next:
        return
    costs = edges.costs

    def run(piece: pd.DataFrame) -> pd.DataFrame:
        chunk = int(piece["chunk"].iloc[0])
        own = piece.sort_values("place")["mark"].tolist()
        after, leads = _costs_after(own, costs[chunk]), ""
        for state in STATES:
            for mark, cost in zip(own, after):
                _, state = steps_at(mark, cost, state)
            leads += state
        return pd.DataFrame({"chunk": [chunk], "leads": [leads]})

    pieces = _pieces(marks, edges, set(edges.next), "last").groupBy("chunk")
    leads = {r.chunk: r.leads for r in pieces.applyInPandas(run, "chunk int, leads string").collect()}
    for chunk in sorted(leads):
        start = edges.states.get(chunk, "-") if chunk in edges.whole else "-"
        edges.states[edges.next[chunk]] = leads[chunk][STATES.index(start)]


def _costs_after(marks: list[str], end: Costs) -> list[Costs]:
    """The cost vector after each of some consecutive turns, the last of which is ``end``."""
    out = [end]
    for mark in reversed(marks[1:]):
        out.append(cost_before(mark, out[-1]))
    return out[::-1]


def _trace(marks: DataFrame, edges: Edges) -> DataFrame:
    """(place, steps, illegal) per turn: its edits, and whether its role may not follow the one before it."""
    costs, states, roles = edges.costs, edges.states, edges.role_before

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("place").reset_index(drop=True)
        number, all_marks = int(chunk["chunk"].iloc[0]), chunk["mark"].tolist()
        conv = chunk["conv_id"]
        new = (conv != conv.shift()) & ~(conv.isna() & conv.shift().isna())
        new.iloc[0] = True
        starts = [*new.to_numpy().nonzero()[0].tolist(), len(chunk)]
        steps, illegal = [], []
        for start, end in zip(starts, starts[1:]):
            inside = end == len(chunk) and number in costs
            own = all_marks[start:end]
            state = states.get(number, "-") if start == 0 else "-"
            role = roles.get(number) if start == 0 else None
            for mark, after in zip(own, _costs_after(own, costs[number] if inside else AT_END)):
                made, state = steps_at(mark, after, state)
                steps.append(made)
                illegal.append(role is not None and role + mark[0] not in ("su", "ua", "au"))
                role = mark[0]
            if not inside:
                steps[-1] = f"{steps[-1]} {steps_at_end(state)}".strip()
        return pd.DataFrame({"place": chunk["place"], "steps": steps, "illegal": illegal})

    return marks.groupBy("chunk").applyInPandas(run, "place long, steps string, illegal boolean")


def repair(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every edit that makes the conversations in ``turns`` (conv_id, turn, role, text) well-formed, in order.

    One row per edit: (conv_id, place, step, edit, role, text, turn, fault,
    illegal). ``edit`` is keep, rerole, delete or insert; ``role`` and ``text``
    are those after the edit, so all rows but the deleted ones, by place and
    step, are the repaired conversation. A turn is blank, a duplicate of an earlier turn of
    its conversation, or truncated if it lacks a closing ``.``, ``!`` or ``?``; ``fault`` names the first that holds.
    Blank and duplicate turns must go. ``illegal`` marks a turn whose role may not
    follow the role before it. Both stand on the first edit of their turn only.

    Null roles and texts are empty, null turns come first, and turns of equal
    number keep their order in the table. Rows without a conv_id are one
    conversation. An empty table gives an empty result; other columns are ignored.
    """
    rows = _in_order(in_small_batches(turns), chunk_rows)
    marks, _ = stage(_marked(rows), "turn-marks")
    edges = Edges(marks)
    _settle_costs(marks, edges)
    _settle_states(marks, edges)
    traced = _trace(marks, edges).join(marks.select("place", "fault"), "place")
    steps = rows.join(traced, "place").select("*", F.posexplode(F.split("steps", " ")).alias("step", "_step"))
    letter, given = F.substring("_step", 1, 1), F.substring("_step", 2, 1)
    edit = F.when(letter == "K", "keep").when(letter == "R", "rerole").when(letter == "D", "delete").otherwise("insert")
    role = F.when(given == "u", ROLES["u"]).when(given == "a", ROLES["a"]).otherwise(F.col("role"))
    first = F.col("step") == 0
    return steps.select(
        "conv_id", "place", "step", edit.alias("edit"), role.alias("role"), F.when(letter == "I", "").otherwise(F.col("text")).alias("text"),
        "turn", F.when(first, F.col("fault")).alias("fault"), (first & F.col("illegal")).alias("illegal"),
    )


SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Summary:
    """Running totals of one conversation."""

    def __init__(self):
        self.turns = self.illegal = self.cost = 0
        self.low = self.high = None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.digest, self.between = hashlib.sha256(), b""
        self.cut_off = False

    def add(self, step: int, edit: str, role: str, text: str, turn: float | None, fault: str | None, illegal: bool) -> None:
        if step == 0:
            if turn is not None and turn != self.high:
                self.turns, self.low, self.high = self.turns + 1, turn if self.low is None else self.low, turn
            self.illegal += illegal
            self.cut_off = fault == FAULTS[2]
            if fault:
                self.faults[fault] += 1
        self.audit.append(edit[0].upper())
        self.cost += {"keep": 0, "rerole": RELABEL, "delete": DELETE, "insert": INSERT}[edit]
        if edit in ("keep", "rerole"):
            self.cost += CUT_OFF * self.cut_off
        if edit != "delete":
            self.digest.update(self.between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarize(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result: its faults, the repair's cost and letters, and a digest of what is left.

    A digest has to read a conversation in order. Edits stream past sorted, so
    a task holds one batch and the letters of one conversation, however long it is.
    """
    key = edits.schema["conv_id"].dataType.simpleString()
    names = [c.split()[0] for c in SUMMARY.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, now = None, None
        for batch in batches:
            done = []
            turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
            ids = [None if pd.isna(c) else c for c in batch["conv_id"]]
            columns = [batch[c].tolist() for c in ("step", "edit", "role", "text")]
            for this, *values in zip(ids, *columns, turns, batch["fault"].tolist(), batch["illegal"].tolist()):
                if now is None or this != conv:
                    if now:
                        done.append((conv, *now.row()))
                    conv, now = this, _Summary()
                now.add(*values)
            yield pd.DataFrame(done, columns=["conv_id", *names])
        if now:
            yield pd.DataFrame([(conv, *now.row())], columns=["conv_id", *names])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "step", "edit", "role", "text", "turn", "fault", "illegal").mapInPandas(run, f"conv_id {key}, {SUMMARY}")
