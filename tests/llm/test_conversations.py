"""Repair of conversations against a plain search; all chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flowsentry.llm.conversations import digests, repair
from flowsentry.llm.edit_grammar import Grammar, START, TAILS, cheapest_end

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, cost string"


def plain_edits(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits of (role, text, fault) rows, the least text among them, and the result's lines."""
    best = {"": (0, "", [])}  # by the result's last initials: nothing, s, u or a
    order = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def insert(found: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, lines) in list(found.items()):
                turn = order[last]
                new = (cost + 2, audit + "I", [*lines, names[turn] + ":"])
                found[turn] = min(found.get(turn, new), new)
        return found

    for role, text, fault in rows:
        found: dict = {}
        for last, (cost, audit, lines) in insert(best).items():
            options = [(last, cost + 3, "D", lines)]
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                options.append((order[last], cost + 2 + more, "R", [*lines, f"{names[order[last]]}:{text}"]))
                if role[:1] == order[last] or (role[:1] == "s" and last == ""):
                    options.append((role[:1], cost + more, "K", [*lines, f"{role}:{text}"]))
            for last, cost, edit, lines in options:
                new = (cost, audit + edit, lines)
                found[last] = min(found.get(last, new), new)
        best = found
    return min(found for last, found in insert(best).items() if last in ("", "a"))


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marked = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    cost, audit, lines = plain_edits(marked)
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults = [fault for _, _, fault in marked]
    roles = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats() -> dict:
    draw, made = random.Random(5), {}
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "It is. ", "naïve…", "a", "b.", "c.", "d.", "e.", "f."]
    for i in range(250):
        turns = [None if draw.random() < 0.05 else t for t in range(draw.randrange(1, 14)) if draw.random() < 0.9] or [0]
        made[i] = [(t, draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", " "]), draw.choice(texts) + draw.choice(["", str(t) + "."]))
                   for t in turns]
        made[i] += made[i][:draw.randrange(2)]
    made[7] = [(t, "user" if t % 3 else "assistant", f"{t % 90}.") for t in range(700)]
    made[None] = [(None, "user", "Hello."), (None, "user", "Hello.")]
    return made


@pytest.mark.parametrize("part_rows", [4096, 3])
def test_repair_equals_a_plain_search(spark, chats, part_rows):
    rows = [(i, *row, "x", "y") for i, made in chats.items() for row in made]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = {row[0]: tuple(row[1:]) for row in digests(repair(docs, part_rows=part_rows)).collect()}
    assert found == {i: plain_report(made) for i, made in chats.items()}


def test_nulls_count_as_a_space_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, 4, None, "Hi.", None, None), (1, 9, "user", None, None, None)], SCHEMA)
    (row,) = repair(docs).collect()
    assert (row.gaps, row.blank, row.illegal, row.audit) == (4, 1, 1, "DD")
    assert row.turns == [] and repair(docs.limit(0)).count() == 0


def test_shared_rules_do_not_change_the_edits():
    draw = random.Random(1)
    rows = ["".join(draw.choice("suaoSUAOxuaua") for _ in range(draw.randrange(12))) for _ in range(400)] + ["u" * 31, "ua" * 50]
    with_rules, without = Grammar(rows, least_uses=2), Grammar(rows, least_uses=10 ** 9)
    assert with_rules.pairs and not without.pairs
    for text in rows:
        spelled = []
        for grammar in (with_rules, without):
            edits = grammar.edits(text)
            cost, end = cheapest_end(edits.costs[START], edits.ranks[START])
            spelled.append((cost, edits.spell(START, end) + TAILS[end]))
        assert spelled[0] == spelled[1]
