"""Exact and near duplicates and repeated passages against plain Python; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from vaultline.llm.exact_dedup import combine, exact_duplicates, fingerprint, normalised
from vaultline.llm.line_dedup import _stretches, without_repeats
from vaultline.llm.near_dedup import near_duplicates

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(400)]


def _prose(words):
    return " ".join(RNG.choices(VOCABULARY, k=words))


def test_fingerprints_combine():
    data = np.random.default_rng(1).integers(0, 256, 200_000, dtype=np.uint8).tobytes()
    for cut in (1, 65_536, 150_001):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:]), len(data) - cut) == fingerprint(data)
    assert fingerprint(b"\0a") != fingerprint(b"a")


def test_exact_duplicates_of_odd_and_long_texts(spark):
    long = _prose(400)
    texts = [None, "", " ", "\t\n", "a b", "a\n\n b", " a b", long, long.replace(" ", "\n"), "ü x", "ü x", "a b"]
    rows = list(enumerate(texts, start=10))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'x' as first")
    clean = {i: normalised((t or "").encode()) for i, t in rows}
    for part_bytes in (1 << 24, 100):  # the second hashes long texts in parts
        got = {r.doc_id: r for r in exact_duplicates(table, part_bytes=part_bytes).collect()}
        assert len(got) == len(rows)
        for i, text in clean.items():
            group = [j for j, other in clean.items() if other == text]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
    assert exact_duplicates(table.limit(0)).count() == 0


def _runs(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def test_near_duplicates_equal_connected_links(spark):
    texts = [None, "", "one two", "One  two", "two one"]
    for _ in range(12):
        words = _prose(120).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 4, 9):
            copy = list(words)
            for at in RNG.sample(range(len(copy)), edits):
                copy[at] = RNG.choice(VOCABULARY)
            texts.append(" ".join(copy))
    texts.append(" ".join(["again"] * 3000))
    texts.append(" ".join(["again"] * 2900))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as label", "2 as a")
    bags = {i: _runs(t or "") for i, t in enumerate(texts)}
    label = {i: i for i in bags}
    for a, b in combinations(bags, 2):
        shared = (bags[a] & bags[b]).total()
        if shared and shared / (bags[a].total() + bags[b].total() - shared) >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    got = {r.doc_id: r for r in near_duplicates(table).collect()}
    assert {i: r.class_id for i, r in got.items()} == label
    sizes = Counter(label.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (i == label[i]) for i, r in got.items())
    assert near_duplicates(table.limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    long, short = _prose(55), _prose(12)
    run = [_prose(20) for _ in range(4)]
    own = [_prose(30) for _ in range(9)]
    texts = {
        1: "\n".join([own[0], long, short]),
        2: "\n".join([own[1], long, own[2]]),  # one long line again
        3: "\n".join([own[3], *run, own[4]]),
        4: "\n".join([*run, short]),  # several short lines again, then a short repeat
        5: "\n".join([own[5], run[0], run[1], own[6]]),  # 40 words: too short to go
        6: "\n".join([own[0], long, short]),  # a whole copy
        7: f"{own[7]}\n\n{own[8]}\n\n{long}\n",
        8: None,
        9: "",
        10: "\n\n",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "3 as emptied", "4 as line")
    got = {r.doc_id: r for r in without_repeats(table).collect()}
    assert len(got) == len(texts)
    for i in (1, 3, 5, 8, 9, 10):
        assert got[i].text == texts[i] and got[i].lines_removed == 0 and not got[i].emptied
    assert got[2].text == f"{own[1]}\n{own[2]}" and got[2].repeats_of == [1]
    assert got[4].text == short and got[4].lines_removed == 4
    assert got[6].emptied and got[6].lines_removed == 3
    assert got[7].text.strip() == f"{own[7]}\n\n{own[8]}"
    assert without_repeats(table.limit(0)).count() == 0


def _later_words(texts, words):
    """The places of words in a run that occurred before, by comparing every run."""
    first, gone = {}, {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        split = text.split()
        for at in range(len(split) - words + 1):
            of, start = first.setdefault(tuple(split[at : at + words]), (i, at))
            if (of, start) != (i, at):
                gone[i].update(range(max(at, start + words) if of == i else at, at + words))
    return gone


def test_passages_inside_lines_go_word_by_word(spark):
    passage = _prose(53)
    texts = {
        1: f"{_prose(70)} {passage} {_prose(30)}",
        2: f"{_prose(9)} {passage} {_prose(80)}",
        3: f"{_prose(20)}\n{_prose(5)} {passage.replace(' ', chr(10), 3)} {_prose(6)}\n{_prose(8)}",
        4: " ".join(["again"] * 300),
        5: " ".join(["once more"] * 90),
        6: f"{_prose(10)} {' '.join(passage.split()[:49])}",  # one word too short to go
    }
    long = _prose(600).split()
    for i in range(7, 40):  # runs of 30 to 90 words from one text, some of them overlapping
        cuts = [(at, at + RNG.randint(30, 90)) for at in RNG.sample(range(500), 3)]
        texts[i] = " ".join(f"{_prose(4)} {' '.join(long[a:b])}" for a, b in cuts)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeats(table).collect()}
    gone = _later_words(texts, 50)
    assert len(gone[2]) >= 53 and len(gone[4]) == 250 and not gone[6]
    for i, text in texts.items():
        assert got[i].text.split() == [w for at, w in enumerate(text.split()) if at not in gone[i]]
        assert got[i].words_removed == len(gone[i])
    assert [len(line.split()) for line in got[3].text.split("\n")] == [20, 5, 6, 8]


def test_passages_are_hashed_in_compiled_code(spark, capsys):
    _stretches(spark.createDataFrame([(1, _prose(60))], "id long, text string"), 50).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Generate " in line]
    assert steps and all("*(" in line.split("Generate ")[0] for line in steps)
