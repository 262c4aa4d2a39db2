"""Near-duplicates by the weighted Jaccard similarity of word shingles, with BagMinHash.

A text is the multiset of its runs of five words. Each distinct run, with its number of
occurrences as weight, drives Poisson processes: one for the weights up to 1, one for those
from 1 to 2, from 2 to 4, and so on, each twice as fast as the one before. A point counts
if it lies under the run's weight, and falls into one of the signature's places. Each place
keeps its earliest point. Two texts agree in a place with a chance that equals their
weighted Jaccard similarity. Points later than a bound by which all places are filled are
never made, so a signature costs little more than one hash per run.

Signatures are cut into bands; texts that agree in a band share a bucket. In each bucket
all texts are compared with a pivot, by the true overlap of their multisets. Where a bucket
still holds texts of different groups, further pivots follow, sixteen times as many each
round, until every pair of a bucket is either compared or known to be in one group. A
bucket of copies is settled by its first pivot, so pairs within a group are never listed.
Texts with too many runs that no other text holds can't be linked, and leave after the
first round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.steps import stored, utf8

SHINGLE = 5
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
PIECE = 1 << 19
TOGETHER = 1 << 16
GROWTH = 16

# Bytes that belong to words (digits, letters in lower case, parts of other characters).
_IN_WORD = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    base = 0xD6E8FEB86659FD93
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(PIECE, np.uint64(b))]))
        for b in (base, pow(base, -1, 1 << 64))
    )


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text in lower case, from running sums over its bytes."""
    out, at = [], 0
    powers, inverse = _powers()
    while at < len(data):
        end = min(at + PIECE, len(data))
        inside = _IN_WORD[data[at:end]]
        if end < len(data) and not inside.all():
            end = at + len(inside) - int(np.argmin(inside[::-1]))  # cut after the last byte outside a word
            inside = inside[: end - at]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum((data[at:end].astype(np.uint64) + np.uint64(1)) * powers[: end - at], out=sums[1:])
        out.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(data: np.ndarray) -> np.ndarray:
    """One hash per run of five words; a shorter text is one run."""
    words = word_hashes(data)
    if not len(words):
        return words
    n = max(len(words) - SHINGLE + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total = (total + words[k : k + n]) * _ODD
    return mix(total)


def _processes(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index, level and rate of every Poisson process that a weight reaches into."""
    index, level, rate = [np.arange(len(runs))], [np.zeros(len(runs), np.uint64)], [np.ones(len(runs))]
    k = 1
    while len(more := np.flatnonzero(counts > (1 << (k - 1)))):
        index.append(more)
        level.append(np.full(len(more), k, np.uint64))
        rate.append(np.full(len(more), float(1 << (k - 1))))
        k += 1
    return np.concatenate(index), np.concatenate(level), np.concatenate(rate)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of ``PLACES`` hashes per bag of distinct runs and their counts."""
    owner = np.repeat(np.arange(len(bags)), [len(r) for r, _ in bags])
    runs, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
    weight = np.array([c.sum() for _, c in bags], float)
    out = np.zeros((len(bags), PLACES), np.uint64)
    bound = PLACES * (np.log(PLACES) + 3) / weight
    todo = np.ones(len(bags), bool)
    while todo.any():
        mine = todo[owner]
        row, run, count = owner[mine], runs[mine], counts[mine]
        index, level, rate = _processes(run, count)
        row, count = row[index], count[index]
        state, time, last = mix(run[index] + (level + np.uint64(1)) * _ODD), np.zeros(len(index)), bound[row]
        places, times, points = [], [], []
        while len(state):
            state = mix(state + _ODD)
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2.0**53) / rate
            on = time <= last
            state, time, last, row, rate, level, count = (x[on] for x in (state, time, last, row, rate, level, count))
            drawn = mix(state ^ _ODD)
            # Level 0 covers weights up to 1, level k those from 2^(k-1) to 2^k.
            height = np.where(level == 0, 0, rate * (1 + (drawn >> np.uint64(32)).astype(float) / 2.0**32))
            under = np.floor(height) < count
            places.append((row * PLACES + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % PLACES)[under])
            times.append(time[under])
            points.append(state[under])
        place, when, point = (np.concatenate(x) for x in (places, times, points))
        order = np.argsort(-when, kind="stable")
        found = np.zeros(out.size, bool)
        out.ravel()[place[order]] = point[order]  # the earliest point is written last
        found[place] = True
        full = found.reshape(out.shape).all(axis=1)
        bound = np.where(todo & ~full, bound * 2, bound)
        todo &= ~full
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band and row of ``signature``; bands never share a hash by design."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    total = np.zeros(parts.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        total = mix(total * _ODD + parts[:, :, k])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, a, b, bands``: two hashes of a text's word runs in order, and its bands."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        rows, prints, bands, waiting, held = [], [], [], [], 0
        for i in range(len(batch)):
            runs = shingles(data[offsets[i] : offsets[i + 1]])
            if len(runs):
                turn = np.arange(1, len(runs) + 1, dtype=np.uint64) * _ODD
                prints.append([np.sum(mix(runs + turn)).view(np.int64), np.sum(mix(runs ^ turn)).view(np.int64)])
                rows.append(i)
                waiting.append(np.unique(runs, return_counts=True))
                held += len(waiting[-1][0])
            if waiting and (held > TOGETHER or i == len(batch) - 1):
                bands.append(_bands(signatures(waiting)))
                waiting, held = [], 0
        if waiting:
            bands.append(_bands(signatures(waiting)))
        if rows:
            flat = pa.array(np.concatenate(bands).ravel())
            a, b = np.array(prints, np.int64).T
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(a), pa.array(b), pa.ListArray.from_arrays(ends, flat)],
                ["id", "a", "b", "bands"],
            )


def _sets(texts: pa.Array) -> pa.Array:
    """The runs of each text as sorted 32-bit numbers; a repeated run counts once per turn."""
    data, offsets = utf8(texts)
    out = []
    for i in range(len(texts)):
        runs = np.sort(shingles(data[offsets[i] : offsets[i + 1]]))
        first = np.concatenate([[True], runs[1:] != runs[:-1]]) if len(runs) else np.zeros(0, bool)
        place = np.arange(len(runs))
        turn = place - np.maximum.accumulate(np.where(first, place, 0))
        out.append(np.sort((mix(runs + turn.astype(np.uint64) * _ODD) >> np.uint64(32)).astype(np.uint32)).tobytes())
    return pa.array(out, pa.binary())


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts from their sets."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        out.append(shared / max(len(a) + len(b) - shared, 1))
    return pa.array(out, pa.float64())


def components(links: DataFrame) -> DataFrame:
    """``id, label`` of every id in ``links`` (``left, right``): the smallest id it is connected to.

    Labels spread along the links and are then replaced by their own labels, which halves
    the way that is left. Every round is written out.
    """
    both = links.select("left", "right").union(links.select("right", "left"))
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("left").alias("id")).agg(F.least("id", F.min("right")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both["right"] == labels["id"])
            .groupBy(F.col("left").alias("id"))
            .agg(F.min("label").alias("near"))
        )
        lower = stored(labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next")), "labels")
        if lower.filter("label != next").isEmpty():
            return labels
        jump = lower.select(F.col("id").alias("next"), F.col("next").alias("jump"))
        moved = stored(lower.join(jump, "next").select("id", "label", F.least("next", "jump").alias("next")), "labels")
        labels = moved.select("id", F.col("next").alias("label"))


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and run of its set."""
    for batch in batches:
        for one, runs in zip(batch.column(0), batch.column(1), strict=True):
            found = np.frombuffer(runs.as_buffer(), np.uint32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([one.as_py()] * len(found), batch.column(0).type), pa.array(found)], ["id", "run"])


def _promising(members: DataFrame, sets: DataFrame, bands: DataFrame, similarity: float) -> DataFrame:
    """``bucket, id, size, shared, bands`` of the texts that can still be linked in their bucket.

    ``shared`` counts the runs of a text that other texts here hold too, so no overlap can
    be larger. A text whose overlap would have to be larger to link it even to the
    shortest text that is long enough has no link here.
    """
    here = sets.join(members.select("id").distinct(), "id", "left_semi")
    id_type = here.schema["id"].dataType.simpleString()
    runs = stored(here.select("id", "runs").mapInArrow(_flat, f"id {id_type}, run long"), "runs")
    common = stored(runs.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "common-runs")
    shared = runs.join(common, "run").groupBy("id").agg(F.count("*").alias("shared"))
    sizes = here.select("id", (F.octet_length("runs") / 4).alias("size")).join(shared, "id").join(bands, "id")
    known = stored(members.select("bucket", "id").join(sizes, "id"), "sized-members")
    shortest = stored(known.groupBy("bucket").agg(F.min("size").alias("shortest")), "shortest")
    other = F.greatest("shortest", F.col("size") * similarity)
    return known.join(shortest, "bucket").filter(F.col("shared") >= _overlap(F.col("size") + other, similarity)).drop("shortest")


def _overlap(sizes: Column, similarity: float) -> Column:
    """The least overlap of two texts with ``sizes`` runs together that are similar enough."""
    return sizes * (similarity / (1 + similarity)) - 1e-6


def _linked(members: DataFrame, texts: DataFrame, bands: DataFrame, similarity: float) -> DataFrame | None:
    """Labels of the texts that have a near-duplicate; ``members`` has ``bucket, id``."""
    sets = texts.join(members.select("id").distinct(), "id", "left_semi")
    sets = stored(sets.select("id", F.arrow_udf(_sets, "binary")(F.lower("text")).alias("runs")), "run-sets")
    compare = F.arrow_udf(_similarity, "double")
    # Until the first pivots are through, every overlap is taken to be possible.
    members = members.withColumns({"size": F.lit(1.0), "shared": F.lit(2), "bands": F.array().cast("array<long>")})
    compared, links, labels, pivots_each = None, None, None, 1
    while True:
        if labels is None:
            grouped = members.withColumn("label", F.col("id"))
        else:
            grouped = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        # Buckets with texts of several groups, and the group that most of a bucket's texts are in.
        sizes = grouped.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        base = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label"))["label"].alias("base"), F.count("*").alias("groups"))
        open_buckets = stored(base.filter("groups > 1").drop("groups"), "open-buckets")
        if open_buckets.isEmpty():
            return labels
        members = stored(grouped.join(open_buckets, "bucket"), "open-members")
        # The text with the fewest runs of its own is the likeliest source of the others.
        central = Window.partitionBy("bucket").orderBy(F.desc(F.col("shared") / F.col("size")), "id")
        # It may be in the largest group already; after that, only texts outside need a turn.
        some = members if pivots_each <= GROWTH else members.filter("label != base")
        pivots = some.withColumn("rank", F.row_number().over(central)).filter(F.col("rank") <= pivots_each)
        pivots = pivots.select("bucket", *[F.col(c).alias(f"pivot_{c}") for c in ("id", "label", "size", "shared", "bands")])
        pivots = stored(pivots, "pivots")
        possible = F.least("shared", "pivot_shared") >= _overlap(F.col("size") + F.col("pivot_size"), similarity)
        if compared is not None:
            # Texts that share several buckets are compared in the first of them.
            possible &= F.col("bucket") == F.get(F.array_intersect("bands", "pivot_bands"), F.lit(0))
        pairs = (
            members.join(pivots, "bucket")
            .filter((F.col("label") != F.col("pivot_label")) & possible)
            .select(F.least("id", "pivot_id").alias("left"), F.greatest("id", "pivot_id").alias("right"))
            .distinct()
        )
        pairs = pairs if compared is None else pairs.join(compared, ["left", "right"], "left_anti")
        found = (
            pairs.join(sets.select(F.col("id").alias("left"), F.col("runs").alias("left_runs")), "left")
            .join(sets.select(F.col("id").alias("right"), F.col("runs").alias("right_runs")), "right")
            .select("left", "right", compare("left_runs", "right_runs").alias("similarity"))
        )
        found = stored(found, "compared")
        first = compared is None
        compared = found.select("left", "right") if first else compared.union(found.select("left", "right"))
        new = found.filter(F.col("similarity") >= similarity).select("left", "right")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = components(links)
        # A pivot has now met its whole bucket.
        done = pivots.select("bucket", F.col("pivot_id").alias("id"))
        members = stored(members.drop("label", "base").join(done, ["bucket", "id"], "left_anti"), "members")
        if first:
            members = stored(_promising(members, sets, bands, similarity), "members")
        pivots_each *= GROWTH


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8
) -> DataFrame:
    """``<id>, class_id, class_size, kept``, one row per document.

    Two texts are linked when the multisets of their runs of five words, in lower case and
    without punctuation, have a weighted Jaccard similarity of at least ``similarity``. A
    class is a set of documents connected by links; its smallest id names it and is kept.
    Texts of under five words are linked when their words are equal. Null texts and texts
    without words have no duplicates. Ids must be unique; other columns play no part.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = documents.schema[id_column].dataType.simpleString()
    lowered = texts.filter("text is not null").select("id", F.lower("text").alias("text"))
    sketches = stored(lowered.mapInArrow(_sketch, f"id {id_type}, a long, b long, bands array<long>"), "sketches")

    # Copies with the same words in the same order are one text from here on.
    words = ["a", "b"]
    copies = stored(sketches.groupBy(*words).agg(F.min("id").alias("first"), F.count("*").alias("n")), "copies")
    repeated = copies.filter("n > 1").drop("n")
    firsts = sketches.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-buckets")
    members = stored(buckets.join(shared, "bucket"), "members")
    labels = None if members.isEmpty() else _linked(members, texts, firsts.select("id", "bands"), similarity)

    same = sketches.join(repeated, words).select("id", "first")
    known = texts.select("id").join(same, "id", "left").withColumn("first", F.coalesce("first", "id"))
    if labels is not None:
        labels = labels.select(F.col("id").alias("first"), "label")
        known = known.join(labels, "first", "left").withColumn("first", F.coalesce("label", "first"))
    classes = stored(known.select("id", F.col("first").alias("class_id")), "classes")
    sizes = stored(classes.groupBy("class_id").agg(F.count("*").alias("class_size")).filter("class_size > 1"), "class-sizes")
    return classes.join(sizes, "class_id", "left").select(
        F.col("id").alias(id_column),
        "class_id",
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        (F.col("class_id") == F.col("id")).alias("kept"),
    )
