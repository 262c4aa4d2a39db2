"""Mixing sources to target weights with blocks of words.

The words of each source, one document after the other, are cut into blocks of equal
length. The mix is a row of output shards: a multinomial draw says how many blocks of each
source a shard holds. The blocks a source gives are numbered through all shards, and a
pseudorandom permutation of the source's block numbers turns each such slot into a block.
So a source is used up evenly: no block comes again before all others have come.

Nothing about a source is gathered in one place: offsets are summed up in two levels, and
slots meet documents in a join on source and block number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.steps import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
WEIGHTS = (3, 1, 2)


def targets(sources: pd.DataFrame, share: float, most: float) -> np.ndarray:
    """Words to take from each source of ``size`` and ``weight``.

    ``share`` times all words are split by weight. A target stops at ``most`` times its
    source's size, and what is over is split anew among the others.
    """
    size, weight = sources["size"].to_numpy(float), sources["weight"].to_numpy(float)
    found, left = np.zeros(len(size)), np.ones(len(size), bool)
    total = min(share, most) * size.sum()
    while left.any():
        found[left] = total * weight[left] / weight[left].sum()
        over = left & (found > most * size)
        if not over.any():
            break
        found[over] = most * size[over]
        total -= found[over].sum()
        left &= ~over
    return found


def _offsets(sizes: DataFrame) -> DataFrame:
    """``start``: words of the same source before each document.

    A source is dealt over many buckets; documents are summed up inside a bucket, buckets
    inside their source.
    """
    buckets = max(64, sizes.count() // 50_000)
    dealt = sizes.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    firsts = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(firsts, ["source_no", "bucket"])
        .select("id", "source_no", "size", (F.col("first") + F.col("inside")).alias("start"))
    )


def _slots(plan: pd.DataFrame, spark, seed: int, shard_slots: int) -> DataFrame:
    """``source_no, slot``: one row per block of the mix, ``slot`` counted within its source.

    Shards are drawn by different tasks, each from its own seed. The draws of a source add
    up to about its share; the last shard evens out the difference.
    """
    wanted = plan["slots"].to_numpy(np.int64)
    numbers = plan["source_no"].to_numpy(np.int64)
    shards = max(1, -(-int(wanted.sum()) // shard_slots))
    chance = wanted / max(wanted.sum(), 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                n = np.random.default_rng([seed, shard]).multinomial(shard_slots, chance)
                yield pd.DataFrame({"shard": shard, "source_no": numbers, "n": n.astype(np.int64)})

    drawn = spark.range(shards, numPartitions=min(shards, 1000)).mapInPandas(draw, "shard long, source_no long, n long")
    so_far = Window.partitionBy("source_no").orderBy("shard")
    limits = spark.createDataFrame(plan[["source_no", "slots"]])
    ranges = (
        drawn.withColumn("end", F.sum("n").over(so_far))
        .join(limits, "source_no")
        .select(
            "source_no",
            F.least(F.col("end") - F.col("n"), "slots").alias("first"),
            F.when(F.col("shard") == shards - 1, F.col("slots")).otherwise(F.least("end", "slots")).alias("end"),
        )
        .filter("end > first")
    )
    return ranges.select("source_no", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))


def _scrambled(x: np.ndarray) -> np.ndarray:
    """A pseudorandom number for each 64-bit number (the last step of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(slots: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """Block of each slot: a permutation of 0 to ``blocks - 1``, another for each pass.

    A Feistel network: a number is split into two digits, each moved in turn by a
    pseudorandom amount that depends on the other. The digits span up to one row more than
    ``blocks``; a number that lands there goes through the network again.
    """
    size = blocks.astype(np.uint64)
    turn, at = np.divmod(slots.astype(np.uint64), size)
    width = np.ceil(np.sqrt(size.astype(float))).astype(np.uint64)
    height = (size + width - np.uint64(1)) // width
    key = _scrambled(turn + _scrambled(size + np.uint64(seed)))
    todo = np.arange(len(at))
    while len(todo):
        w, h, k = width[todo], height[todo], key[todo]
        high, low = np.divmod(at[todo], w)
        for step in range(3):
            low = (low + _scrambled(high ^ _scrambled(k + np.uint64(2 * step))) % w) % w
            high = (high + _scrambled(low ^ _scrambled(k + np.uint64(2 * step + 1))) % h) % h
        at[todo] = high * w + low
        todo = todo[at[todo] >= size[todo]]
    return at.astype(np.int64)


def _block_of(slot: str, blocks: str, seed: int) -> Column:
    @F.arrow_udf("long")
    def block(slots: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(permuted(slots.to_numpy(), sizes.to_numpy(), seed))

    return block(slot, blocks)


def mix_plan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    shard_slots: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and of which of its words.

    The first table has ``id, size, source_size, target, taken`` for every document. The
    second has ``id, first, last, times``: a run of words (counted from 0, ``last``
    excluded) that the mix holds ``times`` times; runs it doesn't hold are absent.

    Sources in code-point order, null last, take ``weights`` in turn. A null text has no
    words. Blocks hold 128 words, fewer in small sources so that these meet their target
    too. Equal input gives an equal mix. Ids must be unique. One row per source is
    gathered at the driver.
    """
    spark = documents.sparkSession
    sized = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = stored(sized, "sizes")
    names = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    names.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    plan = pd.DataFrame({"source": [r["source"] for r in names], "size": [r["size"] for r in names]})
    plan["source_no"] = np.arange(len(plan))
    plan["weight"] = [float(weights[i % len(weights)]) for i in range(len(plan))]
    plan["target"] = targets(plan, share, most)
    plan["block"] = (plan["size"] // 256).clip(1, BLOCK_WORDS)
    plan["blocks"] = -(-plan["size"] // plan["block"])
    passes = np.floor(plan["target"] / plan["size"].clip(lower=1))
    rest = plan["target"] - passes * plan["size"]
    plan["slots"] = (passes * plan["blocks"] + np.round(rest / plan["block"])).clip(upper=most * plan["blocks"]).astype("int64")

    schema = "source string, source_no long, source_size long, target double, block long, blocks long"
    rows = plan[["source", "source_no", "size", "target", "block", "blocks"]].astype(object).values.tolist()
    about = spark.createDataFrame(rows, schema)
    placed = sized.join(about, sized["source"].eqNullSafe(about["source"])).select("id", "size", "source_no")
    numbered = about.drop("source")

    if plan["slots"].sum() == 0:
        runs = spark.createDataFrame([], f"id {sized.schema['id'].dataType.simpleString()}, first long, last long, times long")
    else:
        slots = _slots(plan, spark, seed, shard_slots).join(numbered, "source_no")
        times = (
            slots.withColumn("block_no", _block_of("slot", "blocks", seed))
            .groupBy("source_no", "block_no")
            .agg(F.count("*").alias("times"))
        )
        first, last = F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block"))
        cuts = (
            _offsets(placed)
            .filter("size > 0")
            .join(numbered, "source_no")
            .select("id", "source_no", "size", "start", "block", F.explode(F.sequence(first, last)).alias("block_no"))
        )
        runs = cuts.join(times, ["source_no", "block_no"]).select(
            "id",
            F.greatest(F.col("block_no") * F.col("block") - F.col("start"), F.lit(0)).alias("first"),
            F.least((F.col("block_no") + 1) * F.col("block") - F.col("start"), "size").alias("last"),
            "times",
        )
        runs = stored(runs, "mixed-runs")
    taken = runs.groupBy("id").agg(F.sum((F.col("last") - F.col("first")) * F.col("times")).alias("taken"))
    summary = (
        placed.join(numbered, "source_no")
        .join(taken, "id", "left")
        .select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
    return summary, runs


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The chosen words of each text; see :func:`mixed_documents`."""
    out = []
    for text, chosen in zip(texts, runs, strict=True):
        text, chosen = text.as_py(), chosen.as_py()
        starts = np.array([m.start() for m in re.finditer(WORD, text)] + [len(text)])
        copies = []
        for turn in range(1, max(r["times"] for r in chosen) + 1):
            parts, end = [], None
            for run in (r for r in chosen if r["times"] >= turn):
                if end is not None and run["first"] != end:
                    parts.append("\n")
                parts.append(text[starts[run["first"]] : starts[run["last"]]])
                end = run["last"]
            copies.append("".join(parts).rstrip())
        out.append("\n".join(copies))
    return pa.array(out, pa.string())


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents of the mix, with the columns they came with.

    Each text becomes the words that the mix takes of it, white space between them
    included; what is taken twice follows once more on a new line. Documents of which the
    mix takes nothing are left out. ``options`` are those of :func:`mix_plan`.
    """
    _, runs = mix_plan(documents, id_column, text_column, **options)
    chosen = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last", "times"))).alias("runs"))
    chosen = chosen.select(F.col("id").alias("__mixed_id"), F.col("runs").alias("__runs"))
    joined = documents.join(chosen, documents[id_column] == chosen["__mixed_id"])
    mixed = F.arrow_udf(_cut, "string")(text_column, "__runs")
    return joined.withColumn(text_column, mixed).select(*documents.columns)
