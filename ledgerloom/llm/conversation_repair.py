"""Repair conversations whose turns were lost, emptied, cut, repeated or given a wrong role.

A sound conversation is an optional system turn and then user and assistant in turn, ending with
the assistant. Each turn is kept, gets another role or is deleted, at the least total cost. Where
a conversation stands is one of four states, so the cost of everything before a turn and of
everything after it are two vectors of four. They meet in the middle of the conversation, the
best state there splits it in two, and both halves are solved alike: memory stays at a few bytes
a turn. Texts are never gathered; they stream past the finished edits.

Inserting a missing turn costs more than deleting two turns. Leaving out an inserted turn and one
neighbour (and the system turn, if nothing else follows it) always gives another sound conversation
that costs less, so an insertion is never part of the cheapest repair and is not looked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import present

RENAME_COST, DELETE_COST, CUT_COST = 1, 2, 5
#: States: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
ROLE_OF = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SPOKEN = {state: after for by_state in (NEXT["u"], NEXT["a"]) for state, after in by_state.items()}
#: Faults of a turn, in the order in which they are looked for.
SOUND, BLANK, DUPLICATE, CUT = range(4)


def _moves(initial: str, fault: int) -> list[list[tuple[str, int, int]]]:
    """From each state: the edits of such a turn with their costs and the states they lead to."""
    found = []
    for state in range(4):
        edits = [("D", DELETE_COST, state)]
        if fault in (SOUND, CUT):
            extra = CUT_COST if fault == CUT else 0
            if state in NEXT.get(initial, {}):
                edits.append(("K", extra, NEXT[initial][state]))
            edits.append(("R", RENAME_COST + extra, SPOKEN[state]))
        found.append(edits)
    return found


MOVES = {(initial, fault): _moves(initial, fault) for initial in "sua?" for fault in range(4)}
Turns = list[tuple[str, int]]
#: For a state, the least cost and the rank of the least edits among those of all states.
Costs = dict[int, tuple[int, int]]


def _ranked(best: dict[int, tuple]) -> Costs:
    order = {edits: k for k, edits in enumerate(sorted({b[1:] for b in best.values()}))}
    return {state: (b[0], order[b[1:]]) for state, b in best.items()}


def costs_before(turns: Turns, start: int) -> Costs:
    """What it takes to get from ``start`` to each state behind the turns."""
    costs: Costs = {start: (0, 0)}
    for turn in turns:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in costs.items():
            for edit, price, after in MOVES[turn][state]:
                way = (cost + price, rank, edit)
                if after not in best or way < best[after]:
                    best[after] = way
        costs = _ranked(best)
    return costs


def costs_after(turns: Turns, ends: tuple[int, ...]) -> Costs:
    """What it takes to get from each state before the turns to one of ``ends``."""
    costs: Costs = {state: (0, 0) for state in ends}
    for turn in reversed(turns):
        best = {}
        for state in range(4):
            ways = [(costs[after][0] + price, edit, costs[after][1]) for edit, price, after in MOVES[turn][state] if after in costs]
            if ways:
                best[state] = min(ways)
        costs = _ranked(best)
    return costs


def cheapest_edits(turns: Turns, start: int = START, ends: tuple[int, ...] = SOUND_ENDS) -> list[str]:
    """One letter a turn (Keep, Rename, Delete): the cheapest repair, the first by letters among equals."""
    if len(turns) < 2:
        return [min((price, edit) for edit, price, after in MOVES[t][start] if after in ends)[1] for t in turns]
    half = len(turns) // 2
    before, after = costs_before(turns[:half], start), costs_after(turns[half:], ends)
    meet = min(before.keys() & after.keys(), key=lambda s: (before[s][0] + after[s][0], before[s][1], after[s][1]))
    return cheapest_edits(turns[:half], start, (meet,)) + cheapest_edits(turns[half:], meet, ends)


def cost_of(turns: Turns, edits: list[str]) -> int:
    price = {"K": 0, "R": RENAME_COST, "D": DELETE_COST}
    return sum(price[e] + (CUT_COST if fault == CUT and e != "D" else 0) for (_, fault), e in zip(turns, edits))


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with a digest that orders the rows of one turn; nulls as empty texts."""
    rows = turns.select("conv_id", "turn", present(F.col("role")).alias("role"), present(F.col("text")).alias("text"))
    return rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))


def _review(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of a partition that is sorted by conversation and turn."""
    talk, turns, seen, numbers = None, [], set(), []

    def finished() -> list:
        edits = cheapest_edits(turns)
        faults = [fault for _, fault in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return [talk, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, CUT)), illegal, cost_of(turns, edits), "".join(edits)]

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        done = []
        for conv, turn, role, digest, blank, cut in batch.itertuples(index=False):
            if turns and conv != talk:
                done.append(finished())
                turns, seen, numbers = [], set(), []
            talk = conv
            words = (role, digest)
            fault = BLANK if blank else DUPLICATE if words in seen else CUT if cut else SOUND
            seen.add(words)
            turns.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
            if turn:
                number = int(turn)
                numbers = [numbers[0], number, numbers[2] + (number != numbers[1])] if numbers else [number, number, 1]
        yield pd.DataFrame(done, columns=columns)
    if turns:
        yield pd.DataFrame([finished()], columns=columns)


def audited(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation: conv_id, ``gaps`` in the turn numbers, turns
    that are ``blank``, ``duplicate`` or ``truncated`` (a turn counts once), ``illegal`` role changes,
    ``cost`` and ``audit``, one letter a turn.

    Rows go by turn, null turns first, those of one turn by role and text. Null texts are blank, and
    a null or unknown role cannot be kept. ``conv_id`` must not be null.
    """
    text = F.col("text")
    light = in_order(turns).select(
        "conv_id", "turn", "role", "digest", (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    # As text, a turn number survives pandas even beside nulls.
    return ordered.withColumn("turn", present(F.col("turn").cast("string"))).mapInPandas(
        _review, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audit, at, state = "", 0, START
    for batch in batches:
        kept = []
        for conv, edits, role, text in batch[["conv_id", "audit", "role", "text"]].itertuples(index=False):
            if edits is not None:
                audit, at, state = edits, 0, START
                continue
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            state = NEXT[role[0]][state] if edit == "K" else SPOKEN[state]
            kept.append((conv, role if edit == "K" else ROLE_OF[state], text))
        yield pd.DataFrame(kept, columns=["conv_id", "role", "text"])


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that stay, with their roles, each conversation's in order and in one partition."""
    rows = in_order(turns).withColumns({"audit": F.lit(None).cast("string"), "late": F.lit(1)})
    edits = audits.select("conv_id", "audit", F.lit(0).alias("late"))
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "late", F.col("turn").asc_nulls_first(), "role", "digest").select(
        "conv_id", "audit", "role", "text").mapInPandas(_apply, "conv_id bigint, role string, text string")


def conversation_digests(ordered: DataFrame) -> DataFrame:
    """The SHA-256 of ``role:text`` lines of each conversation, read in the order in which they come."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        talk, whole = None, None
        for batch in batches:
            done = []
            for conv, role, text in batch[["conv_id", "role", "text"]].itertuples(index=False):
                if whole is None or conv != talk:
                    if whole is not None:
                        done.append((talk, whole.hexdigest()))
                    talk, whole = conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    whole.update(f"\n{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if whole is not None:
            yield pd.DataFrame([(talk, whole.hexdigest())], columns=["conv_id", "sha256"])

    return ordered.mapInPandas(digests, "conv_id bigint, sha256 string")
