"""Repair and prefix trie of conversations against brute force; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import numpy as np

from vaultline.llm.conversation_repair import Stack, repair_conversations, repair_summaries
from vaultline.llm.prefix_trie import SlotTable, trie_nodes

TURNS = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


def _random_turns(seed: int, conversations: int) -> list[tuple]:
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No", "Why?", "", None, " \t", "A b.\n", "cut off", "x!"]
    rows = []
    for c in range(conversations):
        turn = 0
        for _ in range(r.randint(1, 7)):
            turn += r.choice([0, 1, 1, 1, 3])
            rows.append((c, r.choice([turn] * 9 + [None]), r.choice(roles), r.choice(texts)))
    r.shuffle(rows)
    return rows


def _in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    by = defaultdict(list)
    for c, turn, role, text in rows:
        by[c].append((turn is not None, turn or 0, role or "", text or "", turn))
    return {c: [(k[4], k[2], k[3]) for k in sorted(v)] for c, v in by.items()}


def _cheapest(turns: list[tuple]) -> tuple[int, str, dict[str, int]]:
    """Cost and letters of the best repair, by trying every edit at every place."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            options += [(3 + c, "I" + s) for c, s in [best(i, "a" if last == "u" else "u", inserted + 1)]]
        if i < len(turns):
            options += [(4 + c, "D" + s) for c, s in [best(i + 1, last, 0)]]
            if faults[i] not in ("blank", "duplicate"):
                extra, initial = 3 * (faults[i] == "truncated"), turns[i][1][:1]
                if initial and initial in follows[last]:
                    options += [(extra + c, "K" + s) for c, s in [best(i + 1, initial, 0)]]
                options += [(3 + extra + c, "R" + s) for c, s in [best(i + 1, "a" if last == "u" else "u", 0)]]
        return min(options, default=(10**6, ""))

    return *best(0, "", 0), {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}


def test_repairs_are_the_cheapest(spark):
    rows = _random_turns(5, 400)
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as again", "2 as id", "'x' as edit")
    edits = defaultdict(list)
    for row in repair_conversations(table).collect():
        edits[row.conv_id].append(row)
    found = {r.conv_id: r for r in repair_summaries(table).collect()}
    expected = _in_order(rows)
    assert set(found) == set(expected) == set(edits)
    for c, turns in expected.items():
        cost, audit, faults = _cheapest(turns)
        assert (found[c].cost, found[c].audit) == (cost, audit)
        assert {f: found[c][f] for f in faults} == faults
        numbers = {t for t, _, _ in turns if t is not None}
        assert found[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in turns]
        assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        steps = sorted(edits[c], key=lambda r: r.step)
        assert "".join(r.edit for r in steps) == audit and [r.step for r in steps] == list(range(1, len(steps) + 1))
        assert [(r.turn, r.old_role, r.text) for r in steps if r.edit != "I"] == turns
        kept = [r for r in steps if r.role is not None]
        shape = "".join(r.role[0] for r in kept).removeprefix("s")
        assert shape == "ua" * (len(shape) // 2)
        text = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert found[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_turn_delivered_twice_keeps_its_first_copy(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for c in range(20) for t in (0, 1, 1, 1, 2, 3)]
    found = repair_summaries(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.audit, r.duplicate, r.cost) for r in found] == [("KKDDKK", 2, 8)] * 20


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." + " word" * (i % 50) + ".") for i in range(30_000)]
    table = spark.createDataFrame([*rows, (2, 0, "user", "z" * 3_000_000)], TURNS)
    found = {r.conv_id: r for r in repair_summaries(table).collect()}
    assert found[1].audit == "K" * 30_000 and found[1].cost == 0
    assert found[2].audit == "D" and found[2].truncated == 1
    assert repair_summaries(table.limit(0)).count() == 0 and repair_conversations(table.limit(0)).count() == 0


def test_the_stack_gives_rows_back_in_reverse_from_its_file():
    stack = Stack(block_characters=1000)
    for i in range(100):
        stack.push((i,), 50)
    assert len(stack.blocks) > 5
    assert [i for (i,) in stack.unload()] == list(range(99, -1, -1))
    assert list(stack.unload()) == []


def _trie(turns: dict[int, list[tuple]]) -> set[tuple]:
    """Every node by listing each conversation under all of its beginnings."""
    members, children = defaultdict(list), defaultdict(int)
    for c, rows in turns.items():
        path = tuple((role, text) for _, role, text in rows)
        for d in range(len(path) + 1):
            members[path[:d]].append((c, d == len(path)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    out = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, end in found if end))
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(found)[0], len(node), parent, len(found), children[node], leaves[node], saved[node], digest))
    return out


def test_trie_matches_brute_force_however_it_is_split(spark):
    r = random.Random(8)
    rows = []
    for c in range(900):
        # A third of the conversations are equal; many others share a first turn.
        path = [0, 0, 0] if c % 3 == 0 else [r.choice([0, 0, 0, 1, 2]) for _ in range(r.randint(1, 9))]
        rows += [(c, t or None, "user" if t % 2 == 0 else None, [None, "é", "word " * 9][p]) for t, p in enumerate(path)]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "2 as conv", "3 as n_convs")
    everyone = spark.createDataFrame([(c,) for c in range(-3, 900)], "conv_id long")
    expected = _trie({c: [] for c in range(-3, 900)} | _in_order(rows))
    columns = ["conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    for limit in (100_000, 1):
        found = [tuple(r) for r in trie_nodes(table, everyone, split_above=limit).select(*columns).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert trie_nodes(table.limit(0)).count() == 0
    assert [r.n_leaves for r in trie_nodes(table.limit(0), everyone).collect()] == [1]


def test_slots_are_perfect_minimal_and_verified():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 20_000))
    table = SlotTable(keys[0], keys[1])
    assert sorted(table.slots.tolist()) == list(range(20_000))
    assert (table.find(keys[0], keys[1]) == table.slots).all()
    assert (table.find(keys[0], keys[1] + 1) == -1).all()
