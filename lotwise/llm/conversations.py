"""Repair of damaged conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Edits are searched by
iterative-deepening A*: depth-first in alphabetical order of the edits' first
letters, under a cost bound that grows until a repair fits.  The first repair
found is then a cheapest one, and of those the alphabetically first.  States
from which no repair fitted are remembered with what had been spent, so
none is searched twice for nothing.

Turns are sorted by conversation across the cluster and read as a stream, so
a task holds one conversation at a time; its repaired turns are one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import text_slices

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What a turn that breaks off costs if it isn't deleted.
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\v\f\r"
# Which first letters of roles may follow each other; "" stands for either end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# Repaired text that a task gathers before it passes it on, in characters.
OUTPUT_CHARS = 4 << 20

RESULT = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
RESULT_TYPES = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


@dataclass(frozen=True)
class Turn:
    """What the search needs to know of a turn."""

    initial: str
    must_go: bool = False
    truncated: bool = False


def _least_costs(turns: list[Turn]) -> list[int]:
    """For each turn, a cost that no repair of it and all later turns can stay below.

    Turns that must go and truncated ones have their price.  Two neighbours
    that may not follow each other need one more edit; of such pairs, only
    ones that share no turn are counted, as one edit can mend two.
    """
    least = [0] * (len(turns) + 1)
    price, later, best, best_after = 0, None, 0, 0
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        if turn.must_go:
            price += COST[DELETE]
        else:
            price += TRUNCATED_COST * turn.truncated
            fits = turn.initial == "a" if later is None else later.initial in FOLLOWS.get(turn.initial, "") and later.initial != ""
            # Deleting a truncated turn saves its price.
            saved = turn.truncated or (later is not None and later.truncated)
            extra = 0 if fits else COST[DELETE] - TRUNCATED_COST if saved else COST[INSERT]
            best, best_after = max(best, extra + best_after), best
            later = turn
        least[i] = price + best
    return least


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The lowest cost of a repair and its edits' first letters in order, alphabetically first among equals."""
    least = _least_costs(turns)
    bound = least[0]
    while True:
        edits, beyond = _search(turns, least, bound)
        if edits is not None:
            return bound, edits
        bound = beyond


def _options(turns: list[Turn], at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits possible before turn ``at``, after a turn with first letter ``last``: edit, cost, next turn, its first letter."""
    turn = turns[at] if at < len(turns) else None
    wanted = FOLLOWS[last][-1]
    if turn:
        yield DELETE, COST[DELETE], at + 1, last
    yield INSERT, COST[INSERT], at, wanted
    if turn and not turn.must_go:
        broken = TRUNCATED_COST * turn.truncated
        if turn.initial and turn.initial in FOLLOWS[last]:
            yield KEEP, COST[KEEP] + broken, at + 1, turn.initial
        yield REROLE, COST[REROLE] + broken, at + 1, wanted


def _search(turns: list[Turn], least: list[int], bound: int) -> tuple[str | None, float]:
    """The first repair that costs at most ``bound``; without one, the next bound worth trying."""
    if not turns:
        return "", 0
    failed: dict[tuple[int, str], int] = {}
    beyond = float("inf")
    edits: list[str] = []
    open_states = [(0, "", 0, _options(turns, 0, ""))]
    while open_states:
        at, last, spent, options = open_states[-1]
        for edit, cost, then, initial in options:
            total = spent + cost
            if total + least[then] > bound:
                beyond = min(beyond, total + least[then])
            elif failed.get((then, initial), bound + 1) > total:
                edits.append(edit)
                if then == len(turns) and initial in ("", "a"):
                    return "".join(edits), bound
                open_states.append((then, initial, total, _options(turns, then, initial)))
                break
        else:
            failed[at, last] = spent
            open_states.pop()
            if edits:
                edits.pop()
    return None, beyond


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns (role, text) that ``edits`` leave; inserted ones have no text."""
    out, at, last = [], 0, ""
    for edit in edits:
        role, text = turns[at] if edit in (KEEP, REROLE) else ("", "")
        if edit != DELETE:
            role = role if edit == KEEP else ROLES[FOLLOWS[last][-1]]
            out.append({"role": role, "text": text})
            last = role[:1]
        at += edit != INSERT
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation's rows (turn, role, text), in order."""
    seen: set[tuple[str, str]] = set()
    turns, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        ended = text.rstrip(WHITE_SPACE)
        fault = "blank" if not ended else "duplicate" if (role, text) in seen else "truncated" if ended[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_edits(turns)
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "repaired": apply_edits([(role, text) for _, role, text in rows], audit),
    }


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Repair every conversation; one row for each id.

    Turns are taken by number, those without one first; turns that share a
    number by role and text.  Each turn has at most one fault: ``blank``
    without any text, ``duplicate`` if role and text occurred before, or
    ``truncated`` if its text doesn't end in ``.``, ``!`` or ``?``.  Blank and
    duplicate turns are always deleted.

    Returns the id column, the number of turns with each fault, ``gaps`` (turn
    numbers missing between the first and the last), ``illegal`` (neighbours
    whose roles may not follow each other), and the cheapest repair: ``cost``,
    ``audit`` (one letter for each edit: delete, insert, keep, change role) and
    ``repaired``, an array of role and text.  NULL roles and texts count as
    empty; turns with a NULL id form one conversation.
    """
    ordered = turns.select(
        F.col(id_column).alias(id_column), F.col(turn_column).cast("long").alias("_turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("_role"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
    )
    ordered = ordered.repartition(F.col(id_column)).sortWithinPartitions(id_column, "_turn", "_role", "_text")
    result = turns.sparkSession.createDataFrame([], RESULT_TYPES).schema
    schema = type(result)([ordered.schema[0], *result.fields])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, results, chars, kind = [], [], 0, None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0)
                for part in text_slices(batch, "_text"):
                    yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

        def gathered() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pylist(results, RESULT)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind.type), *found.columns], names=[kind.name, *RESULT.names])

        for conversation, group in groupby(rows(), itemgetter(0)):
            ids.append(conversation)
            results.append(repair([row[1:] for row in group]))
            chars += 100 + sum(len(turn["text"]) for turn in results[-1]["repaired"])
            if chars > OUTPUT_CHARS:
                yield gathered()
                ids, results, chars = [], [], 0
        if ids:
            yield gathered()

    return ordered.mapInArrow(repaired, schema)
