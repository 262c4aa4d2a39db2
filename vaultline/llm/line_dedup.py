"""Repeated passages, found by fingerprints of word runs.

A passage is a run of words, wherever it starts and ends: inside a line, or over many. Every
window as long as the shortest passage gets a mark, the hash of half a window of words from
the first anchor in it. Anchors are places chosen by the words there alone, so equal windows
have equal marks, and neighbouring windows mostly share one. Windows that share a mark form
a stretch, which is hashed as a whole.

Only marks that occur more than once are looked at further. Equal stretches repeat each
other in full. Where stretches with one mark differ, as they do at the ends of a passage,
one of each kind is compared window by window, which extends a match word by word both ways.
Of equal passages the first stays, in the order of ids and places; later ones are deleted.

All steps are DataFrame operations. A very common passage is one row per task after partial
aggregation, and adaptive joins split it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.steps import stored

# The characters that \s stands for.
BLANKS = " \t\n\x0b\f\r"
# One place in so many is an anchor.
ANCHOR_EVERY = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(text: str) -> Column:
    """The hash of every word of a text."""
    return F.transform(F.split(F.btrim(text, F.lit(BLANKS)), r"\s+"), lambda word: F.xxhash64(word)).alias("hashes")


def _run(start: Column, length: Column | int) -> Column:
    """The hashes of ``length`` words from the word ``start``, counted from 0."""
    return F.slice("hashes", start + 1, length)


def _stretches(texts: DataFrame, words: int) -> DataFrame:
    """``id, start, more, mark, key``: the windows of every text, by stretches with one mark.

    A stretch has the windows that start at ``start`` and at the ``more`` words after it;
    ``mark`` and ``key`` together are the hash of all its words.
    """
    half = max(words // 2, 1)
    reach = words - half
    hashes, at, before, start = F.col("hashes"), F.col("at"), F.col("before"), F.col("start")
    last = F.size(hashes) - words

    def anchor(i: Column) -> Column:
        # The second word is looked up only where the first one fits.
        return (F.get(hashes, i).bitwiseAND(F.lit(1)) == 0) & (F.get(hashes, i + (half - 1)).bitwiseAND(F.lit(ANCHOR_EVERY // 2 - 1)) == 0)

    # The place after the last half window closes the list.
    places = F.concat(F.filter(F.sequence(F.lit(0), last + reach), anchor), F.array(last + reach + 1))
    # Only hashes and places are worked out per text; what follows is compiled code over rows.
    # Outer generators work their arrays out once, not again in a filter.
    anchors = (
        texts.select("id", _hashes("text"))
        .select("id", "hashes", F.when(F.size(hashes) >= words, places).alias("places"))
        .select("id", "hashes", "places", F.posexplode_outer("places").alias("i", "at"))
        .select("id", "hashes", "at", F.coalesce(F.get("places", F.col("i") - 1), F.lit(-1)).alias("before"))
    )
    # A window that has no anchor is its own.
    alone = F.when(at - before > reach + 1, F.sequence(before + 1, at - reach - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.concat(alone, F.array(F.greatest(before + 1, at - reach)))
    is_alone = start + reach < at
    # What follows the words of the mark, up to the end of the last window.
    rest = _run(at + half, start + F.col("more") + reach - at)
    return (
        anchors.select("id", "hashes", "at", F.explode_outer(starts).alias("start"))
        .select("id", "hashes", "start", F.when(is_alone, start).otherwise(at).alias("at"), F.when(is_alone, 0).otherwise(F.least(at, last) - start).alias("more"))
        .filter("more >= 0")  # texts shorter than a window have none
        .select("id", "start", "more", F.xxhash64(_run(at, half)).alias("mark"), F.xxhash64(at - start, _run(start, at - start), rest).alias("key"))
    )


def _built(side: DataFrame) -> DataFrame:
    """The smaller side of a join, with one row per key: a hash table of it spares sorting the other side."""
    return side.hint("shuffle_hash")


def _later(found: DataFrame, firsts: DataFrame, by: list[str]) -> DataFrame:
    """``id, start, more, first``: what occurs in ``found`` after its first place."""
    return found.join(_built(firsts.select(*by, "first")), by).filter(F.struct("id", "start") > F.col("first")).select("id", "start", "more", "first")


def repeated_words(texts: DataFrame, words: int) -> DataFrame:
    """``id, start, end, first_ids``: the runs of words in ``texts`` that repeat a passage.

    ``start`` is the first word of a run, counted from 0, and ``end`` the word after it.
    Runs of a text don't touch. ``first_ids`` names texts that hold the passages before.
    ``texts`` has ``id`` and ``text``.
    """
    first = F.min(F.struct("id", "start")).alias("first")
    stretches = stored(_stretches(texts, words), "stretches")
    # The counts are written out, so that the joins shuffle both sides themselves and a very
    # common key can be split over tasks.
    common = stored(stretches.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "common-marks")
    candidates = stored(stretches.join(_built(common), "mark"), "candidate-stretches")
    firsts = stored(candidates.groupBy("mark", "key").agg(first, F.max("more").alias("more")), "first-stretches")
    mixed = stored(firsts.groupBy("mark").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "mixed-marks")
    open_ends = (
        firsts.join(mixed, "mark")
        .groupBy(F.col("first.id").alias("id"))
        .agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "more")).alias("ends"))
    )
    windows = (
        texts.join(_built(open_ends), "id")
        .select("id", _hashes("text"), "ends")
        .select("id", "hashes", F.inline_outer("ends").alias("first_start", "more"))
        .select("id", "hashes", F.explode_outer(F.sequence("first_start", F.col("first_start") + F.col("more"))).alias("start"))
        .select("id", "start", F.lit(0).alias("more"), F.xxhash64(_run(F.col("start"), words)).alias("key"))
    )
    windows = stored(windows, "end-windows")
    first_windows = stored(windows.groupBy("key").agg(first, F.count("*").alias("n")).filter("n > 1"), "first-windows")
    later = _later(candidates, firsts, ["mark", "key"]).unionByName(_later(windows, first_windows, ["key"]))
    # Where a passage overlaps its own repeat, the words of the first one stay.
    own = F.when(F.col("first.id") == F.col("id"), F.col("first.start") + words)
    runs = later.select(
        "id", F.greatest("start", own).alias("start"), (F.col("start") + F.col("more") + words).alias("end"), F.col("first.id").alias("first_id")
    )
    in_order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("first_id").alias("first_ids"))
        .drop("run")
    )


def _without(text: str, runs: str) -> Column:
    """The text without its ``runs`` of words; what stood on different lines stays on different lines."""

    def kept(parts: Column) -> Column:
        def before(run: Column, i: Column) -> Column:
            start = F.coalesce(F.get(F.col(runs), i - 1)["end"], F.lit(0))
            part = F.array_join(F.slice(parts, start + 1, run["start"] - start), "")
            gone = F.array_join(F.slice(parts, run["start"] + 1, run["end"] - run["start"]), "")
            joins_lines = gone.contains("\n") & ~part.rlike(r"\n\s*\z")
            return F.when(joins_lines, F.regexp_replace(part, r"\s+\z", "\n")).otherwise(part)

        end = F.element_at(F.col(runs), -1)["end"]
        start = F.array_join(F.transform(runs, before), "")
        rest = F.array_join(F.slice(parts, end + 1, F.size(parts)), "")
        return F.when(end < F.size(parts), F.concat(start, rest)).otherwise(F.regexp_replace(start, r"\s+\z", ""))

    return _with(F.regexp_extract_all(text, F.lit(r"\S+\s*"), F.lit(0)), kept)


def without_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 50
) -> DataFrame:
    """All documents with ``text`` cleaned, and four further columns.

    ``words_removed`` counts the deleted words and ``lines_removed`` the lines of which
    nothing is left, ``repeats_of`` lists the ids of documents that hold the deleted
    passages, and ``emptied`` is true where nothing but repeats was in the text. A passage
    is a run of at least ``words`` words, wherever in its lines it starts and ends; shorter
    repeats stay. White space between words plays no part in the comparison. Null and empty
    texts come back as they are. Ids must be unique. Columns of ``documents`` named like a
    new column give way to it.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text is not null")
    removed = (
        repeated_words(texts, words)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__runs"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("first_ids")))).alias("__of"),
            F.sum(F.col("end") - F.col("start")).cast("int").alias("__n"),
        )
        .withColumnRenamed("id", "__id")
    )
    removed = stored(removed, "repeated-runs")
    new = {"words_removed", "lines_removed", "repeats_of", "emptied"}
    old = documents.select(*[c for c in documents.columns if c not in new])
    joined = old.join(_built(removed), old[id_column] == removed["__id"], "left").withColumn(
        "__text", F.when(F.col("__n") > 0, _without(text_column, "__runs")).otherwise(F.col(text_column))
    )
    lines = F.lit(r"\S[^\n]*")
    fewer = F.regexp_count(F.col(text_column), lines) - F.regexp_count(F.col("__text"), lines)
    return joined.select(
        *[F.col("__text").alias(c) if c == text_column else F.col(c) for c in old.columns],
        F.coalesce("__n", F.lit(0)).alias("words_removed"),
        F.when(F.col("__n") > 0, fewer).otherwise(0).alias("lines_removed"),
        F.coalesce("__of", F.array().cast(removed.schema["__of"].dataType)).alias("repeats_of"),
        ((F.coalesce("__n", F.lit(0)) > 0) & (F.col("__text") == "")).alias("emptied"),
    )
