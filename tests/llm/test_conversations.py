"""Conversation repair against trying all edits, on chats that are made up for the test."""

import random
import re
from hashlib import sha256

import pytest

from riverbed.llm import conversations
from riverbed.llm.queries import repaired_conversations
from riverbed.llm.storage import ship_package

NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Least (cost, audit) over all edits of (initial, fault) turns, found by trying them all."""
    best = (3 * len(turns), "D" * len(turns))

    def go_on(place, roles, cost, audit, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        steps = [(2, "I", role, place, inserts + 1) for role in "ua" if inserts < 3]
        if place < len(turns):
            initial, fault = turns[place]
            late = int(fault == "truncated")
            steps.append((3, "D", "", place + 1, 0))
            if fault not in ("blank", "duplicate"):
                steps += [(late, "K", initial, place + 1, 0), *[(2 + late, "R", role, place + 1, 0) for role in "ua"]]
        for price, letter, role, after, count in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                go_on(after, roles + role, cost + price, audit + letter, count)

    go_on(0, "", 0, "", 0)
    return best


def plain_report(turns):
    """What the repair of one conversation's (turn, role, text) rows must report."""
    seen, marked = set(), []
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
        marked.append((role[0], fault))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit = cheapest(marked)
    rows, lines, last = iter(turns), [], ""
    for letter in audit:
        row = None if letter == "I" else next(rows)
        if letter != "D":
            role = row[1] if letter == "K" else NAMES["a" if last == "u" else "u"]
            lines.append(f"{role}:{row[2] if row else ''}")
            last = role[0]
    faults = [fault for _, fault in marked]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
            cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_parsing_finds_the_cheapest_edits():
    chance = random.Random(4)
    for _ in range(400):
        turns = [(chance.choice("suaaut"), chance.choice([None, None, None, "truncated", "blank", "duplicate"]))
                 for _ in range(chance.randrange(6))]
        tops = conversations.parsed(turns, "")
        assert min(tops[top][:2] for top in ("", conversations.PAIR) if top in tops) == cheapest(turns)


@pytest.mark.parametrize("segment_turns", [2, 4096])
def test_repairs_equal_plain_ones(spark, segment_turns, monkeypatch):
    ship_package(spark)
    chance, rows = random.Random(8), []
    for conv_id in [None, *range(60)]:
        turns = sorted(chance.sample(range(-3, 9), chance.randrange(1, 7)))
        texts = ["Yes.", "No!  ", "cut", "", " \t", "é?", "a ", "Line\nbreak."]
        rows += [(conv_id, turn, chance.choice(["system", "user", "assistant", "user", "assistant", "tool"]), chance.choice(texts))
                 for turn in turns]
    rows += [(7, None, "system", "First."), (99, 1, "user", "Twice."), (99, 1, "user", "Twice.")]
    found = conversations.repair
    monkeypatch.setattr(conversations, "repair", lambda turns: found(turns, segment_turns))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in repaired_conversations(frame).collect()}
    for conv_id in {row[0] for row in rows}:
        turns = sorted([row[1:] for row in rows if row[0] == conv_id], key=lambda row: (row[0] is not None, row[0] or 0))
        assert got[conv_id] == plain_report(turns), (conv_id, turns)
    assert repaired_conversations(frame.limit(0)).count() == 0


def test_null_roles_and_texts_are_repaired(spark):
    ship_package(spark)
    rows = [(1, 0, None, "Hello."), (1, 1, "assistant", None), (2, None, None, None)]
    plans, turns = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {row.conv_id: (row.blank, row.cost, row.audit) for row in plans.collect()} == {1: (1, 6, "DD"), 2: (1, 3, "D")}
    assert turns.count() == 0
