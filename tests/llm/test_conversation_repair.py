"""Conversation repair against plain Python that tries all edits. All chat turns here are made up."""

import hashlib
import random
import re

import pytest

from ledgerspark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place long, seen string"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def expected(rows):
    """The result for rows (turn, role, text) of one conversation, from a table over all states."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    counts, faults, before = dict(blank=0, duplicate=0, truncated=0), [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not solid else "duplicate" if (role, text) in before
                 else "truncated" if solid[-1] not in ".!?" else None)
        before.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", []), "a": (0, "", [])}
    for i in range(len(rows), -1, -1):
        if i < len(rows):
            _, role, text = rows[i]
            after, best = best, {}
            for state in following:
                options = []
                if state in after:
                    options.append((2, "D", None, state))
                if faults[i] not in ("blank", "duplicate"):
                    stay = 5 * (faults[i] == "truncated")
                    if (state, role[:1]) in STEPS:
                        options.append((stay, "K", f"{role}:{text}", STEPS[state, role[:1]]))
                    options.append((1 + stay, "R", f"{dict(u='user', a='assistant')[following[state]]}:{text}",
                                    following[state]))
                found = [(cost + after[to][0], edit + after[to][1], [line, *after[to][2]])
                         for cost, edit, line, to in options if to in after]
                if found:
                    best[state] = min(found, key=lambda x: x[:2])
        for _ in following:  # inserts lead from state to state at the same turn
            for state, to in following.items():
                if to in best:
                    cost, audit, lines = best[to]
                    new = (5 + cost, "I" + audit, [dict(u="user:", a="assistant:")[to], *lines])
                    if state not in best or new[:2] < best[state][:2]:
                        best[state] = new
    cost, audit, lines = best[""]
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(x for x in lines if x is not None).encode()).hexdigest())


def made_up(rng, length):
    texts = ["Hello.", "Why?", "Because", "", " \n", "Yes! ", "é.\t", "No.\x1c", None, *[f"Point {i}." for i in range(length)]]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "usr"]
    turn, rows = 0, []
    for i in range(length):
        turn += rng.choice([0, 1, 1, 1, 1, 2])
        role = roles[i % 2] if rng.random() < 0.7 else rng.choice(roles)
        rows.append((None if rng.random() < 0.05 else turn, role, rng.choice(texts)))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def repaired(spark, turns_by_id, **more):
    rows = [(conv, *row, 1, "x") for conv, turns in turns_by_id.items() for row in turns]
    random.Random(1).shuffle(rows)
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(8), **more).collect()
    result = {r["conv_id"]: tuple(r)[1:] for r in found}
    assert len(result) == len(found)
    return result


def test_short_conversations(spark):
    rng = random.Random(5)
    conversations = {i: made_up(rng, rng.randint(1, 9)) for i in range(600)} | {None: made_up(rng, 5)}
    assert repaired(spark, conversations) == {i: expected(rows) for i, rows in conversations.items()}


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_a_conversation_spread_over_tasks(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = random.Random(piece)
    conversations = {1: made_up(rng, 3), 2: made_up(rng, 900), 3: made_up(rng, 200), 4: [(1, "user", "Hi.")] * 500}
    assert repaired(spark, conversations) == {i: expected(rows) for i, rows in conversations.items()}


def test_well_formed_turns_stay(spark):
    rows = [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")]
    text = "system:Be brief.\nuser:Hi!\nassistant:Hello."
    assert repaired(spark, {7: rows})[7] == (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(text.encode()).hexdigest())


def test_conversations_without_turns(spark):
    every = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    found = repaired(spark, {1: [(1, "user", "Hi.")]}, conversations=every)
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {1: expected([(1, "user", "Hi.")]), 2: nothing, None: nothing}
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_turn(spark):
    rows = [(1, "user", "word " * 400_000 + "."), (2, "assistant", "Yes.")]
    assert repaired(spark, {1: rows})[1] == expected(rows)
