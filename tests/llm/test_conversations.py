"""Conversation repair against trying every sequence of edits; all turns are made up for the tests."""

import random
import re

import pytest

from lotwise.llm.conversations import Turn, apply_edits, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string"


def by_dynamic_programming(turns):
    """Lowest (cost, edits) from the last turn back, as plain tuples compared whole."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    # Edits of at most two inserts between turns: more can't be part of a cheapest repair.
    best = {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for turn in reversed(turns):
        taken = {}
        for last in after:
            options = [(best[last][0] + 4, "D" + best[last][1])]
            if not turn.must_go:
                extra = 3 * turn.truncated
                if turn.initial in (("s", "u") if last == "" else (after[last],)):
                    options.append((best[turn.initial][0] + extra, "K" + best[turn.initial][1]))
                options.append((best[after[last]][0] + 3 + extra, "R" + best[after[last]][1]))
            taken[last] = min(options)
        for _ in range(2):
            best = {last: min(taken[last], *((taken[x][0] + 3 * n, "I" * n + taken[x][1]) for n, x in ((1, after[last]), (2, after[after[last]]))))
                    for last in after}
    return best[""]


def test_search_finds_the_cheapest_and_first_edits():
    draw = random.Random(2)
    for _ in range(4000):
        turns = [Turn(draw.choice("ssuuuaaax"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randint(0, 9))]
        turns = [Turn(t.initial, t.must_go, t.truncated and not t.must_go) for t in turns]
        cost, edits = cheapest_edits(turns)
        assert (cost, edits) == by_dynamic_programming(turns), turns
        left = apply_edits([({"s": "system", "u": "user", "a": "assistant", "x": "x"}[t.initial], "") for t in turns], edits)
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in left))


def test_long_conversations():
    draw = random.Random(4)
    turns = [Turn("ua"[i % 2], draw.random() < 0.05, draw.random() < 0.05) for i in range(3000) if draw.random() > 0.05]
    turns = [Turn(t.initial, t.must_go, t.truncated and not t.must_go) for t in turns]
    assert cheapest_edits(turns) == by_dynamic_programming(turns)


def repaired(spark, rows):
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    return {r["conv_id"]: r.asDict() for r in repair_conversations(table).collect()}


@pytest.mark.parametrize("parts", [1, 7])
def test_faults_and_repairs(spark, parts):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 1, "assistant", "Two"), (2, 2, "user", " \t"),
        (3, None, "assistant", "First."), (3, 0, "user", "Second."),
        (4, 0, None, None), (None, 1, "user", "x" * 100_000 + "."),
    ]
    random.Random(parts).shuffle(rows)
    found = repaired(spark, rows)
    faults = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in found.items()}
    assert faults == {
        1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 0, 0, 0, 0, 6, "IKKI"),
        4: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [tuple(t) for t in found[3]["repaired"]] == [("user", ""), ("assistant", "First."), ("user", "Second."), ("assistant", "")]
    assert found[4]["repaired"] == []


def test_empty_table(spark):
    assert repaired(spark, []) == {}
