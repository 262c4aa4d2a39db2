"""Packing, mixing, URL rules and neighbours against brute force; all rows are made up."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm.mixing import mix_plan, mixed_documents, permuted
from vaultline.llm.neighbours import nearest_neighbours
from vaultline.llm.packing import pack_documents, sum_of_squares
from vaultline.llm.url_rules import judge_urls


def test_sum_of_squares_never_overfills():
    sizes = np.random.default_rng(3).integers(1, 101, 5000)
    sequence, offset = sum_of_squares(np.sort(sizes)[::-1], 100)
    used = np.bincount(sequence, weights=np.sort(sizes)[::-1])
    assert used.max() <= 100 and (offset + np.sort(sizes)[::-1]).max() <= 100
    assert len(used) <= 1.02 * sizes.sum() / 100


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "It's a test.", "Größe ÉTÉ 12,5", "日本語 ok\u0085x", "<|endoftext|> a", "word " * 500, "z" * 900, "a\tb  c\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as piece", "2 as shard")
    rows = pack_documents(table, path, length=64).collect()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        for r in pieces:
            assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert pack_documents(table.limit(0), path).count() == 0


def test_permutation_of_blocks():
    for blocks in (1, 2, 3, 17, 1000, 99_991):
        for turn in (0, 1):
            slots = np.arange(blocks) + turn * blocks
            assert sorted(permuted(slots, np.full(blocks, blocks), 7)) == list(range(blocks))
    slots = np.arange(1_000_000) + 5_000_000_000
    found = permuted(slots, np.full(len(slots), 12_000_000_000), 7)
    assert len(np.unique(found)) == len(slots) and found.min() >= 0 and found.max() < 12_000_000_000
    # Neighbouring slots take blocks at distances that hardly ever repeat.
    assert len(np.unique(np.diff(found))) > 0.99 * len(slots)


def test_mix_meets_targets(spark):
    rows = [(i, ["b", "a", None, "c"][i % 4], None if i == 8 else " ".join(f"w{i}x{k}" for k in range(i % 90))) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as start")
    plan = [tuple(r) for r in mix_plan(table)[0].orderBy("id").collect()]
    assert plan == [tuple(r) for r in mix_plan(table)[0].orderBy("id").collect()]
    taken, wanted, total = defaultdict(int), {}, 0
    for (i, size, _, target, n), (_, source, text) in zip(plan, rows, strict=True):
        assert size == len((text or "").split()) and n <= 2 * size
        taken[source] += n
        wanted[source] = target
        total += size
    assert sum(wanted.values()) == pytest.approx(1.5 * total)
    assert all(taken[s] == pytest.approx(wanted[s], rel=0.02) for s in wanted)
    mixed = {r.doc_id: r.text for r in mixed_documents(table).collect()}
    assert {i: len(t.split()) for i, t in mixed.items()} == {p[0]: p[4] for p in plan if p[4]}
    assert all(set(t.split()) <= set(rows[i][2].split()) for i, t in mixed.items())
    assert mix_plan(table.limit(0))[0].count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("x.com", "/en/", "block"), ("a.x.com", "/en/", "allow"), ("net", "/e", "block"), (None, "/", "block")]
    urls = ["http://X.com/en/1", "https://a.x.com/en/", "http://b.a.x.com/en/q?x#y", "http://yx.com/en/", "http://x.com", "ftp://n.net/em#/", "x.com/en/", None, "", "http://x.com?u=http://n.net/e"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as rule", "2 as short")
    got = {r.page_id: r for r in judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, best[2], best[3])


def test_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(40, size=3000)] + 0.5 * rng.normal(size=(3000, 16))).tolist()
    x[5:60] = [x[5]] * 55
    x += [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "2 as leaf")
    asks = F.col("vec_id") % 20 == 0
    found = defaultdict(dict)
    for r in nearest_neighbours(table, asks, neighbours=10, leaf_rows=300).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    good = np.array(x[:3000])
    hits = 0
    assert set(found) == set(range(0, 3000, 20))
    for q, near in found.items():
        scores = good @ good[q]
        best = [int(i) for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != q][:10]
        assert sorted(near) == list(range(1, 11)) and all(near[k][1] == pytest.approx(scores[near[k][0]]) for k in near)
        hits += len({v for v, _ in near.values()} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    few = nearest_neighbours(table.filter("vec_id in (0, 7, 8)"), asks).collect()
    assert sorted(r.vec_id for r in few) == [7, 8]
    assert nearest_neighbours(table.limit(0), asks).count() == 0


def test_very_long_texts_are_never_cut_inside_a_word():
    from tokenizers import Tokenizer, models, pre_tokenizers

    from vaultline.llm.packing import STRETCH, TextTokens

    model = models.WordLevel({"[UNK]": 0, "word": 1, "é": 2}, unk_token="[UNK]")
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokens = TextTokens.__new__(TextTokens)
    tokens.tokenizer = tokenizer
    for text in ("word\n" * (STRETCH // 4), "word\té\t" * (STRETCH // 5), "x" * (STRETCH + 9) + " word", "é " + "x" * (2 * STRETCH)):
        whole = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert tokens._general(text) == whole.tobytes()


def test_sparse_vectors_find_as_many_neighbours_as_there_are(spark):
    r = np.random.default_rng(4)
    rows = []
    for i in range(4200):  # a few crowded directions and many lonely ones make leaves of very uneven size
        vector = [0.0] * 16
        vector[int(r.integers(0, 3)) if i % 10 else int(r.integers(3, 16))] = float(r.integers(1, 500))
        rows.append((i, vector))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, leaf_rows=64).groupBy("query_id").count().collect()
    assert len(found) == 210 and {r["count"] for r in found} == {20}
