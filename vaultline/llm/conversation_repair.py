"""Cheapest repair of the turns of conversations, streamed in turn order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn is kept, deleted or given the role user or assistant, and empty
turns may be inserted. Blank turns and turns that repeat an earlier one must go; a turn that
breaks off before its end costs extra unless it goes.

Rows are partitioned by conversation and sorted from the last turn to the first. A task reads
them as a stream and carries only four costs: those of the best repair of the turns read so
far, by the role that comes before them. The edits chosen for each turn are laid on a stack, in
the task's temporary file where it grows large, and read back from the first turn on.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow, other than a first system turn.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(NOTHING, "s"): SYSTEM} | {(s, "u"): USER for s in (NOTHING, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
# Cost of finishing after the last turn: a user turn needs its answer, a system turn both.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}


@cache
def best_edits(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Costs from this turn on and the edit to make, for each thing that can come before it.

    ``costs`` are those from the next turn on. They are returned less the smallest of them, so
    that few different ones occur. Among equally cheap edits the first letter wins.
    """
    best = []
    for before in range(4):
        options = [(DELETE_COST + costs[before], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            options.append((REROLE_COST + extra + costs[FOLLOWING[before]], REROLE))
            if (before, initial) in KEPT:
                options.append((extra + costs[KEPT[before, initial]], KEEP))
        best.append(min(options))
    for _ in range(3):  # an inserted turn leads to another state before the same turn
        best = [min(b, (INSERT_COST + best[FOLLOWING[before]][0], INSERT)) for before, b in enumerate(best)]
    least = min(best)[0]
    return tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


class Stack:
    """A stack whose full blocks lie in a temporary file, gone with the task that made it."""

    def __init__(self, block_characters: int = 1 << 24):
        self.block_characters = block_characters
        self.rows: list[tuple] = []
        self.characters = 0
        self.file = None
        self.blocks: list[int] = []

    def push(self, row: tuple, characters: int) -> None:
        self.rows.append(row)
        self.characters += characters + 100
        if self.characters > self.block_characters:
            self.file = self.file or tempfile.TemporaryFile()
            self.blocks.append(self.file.tell())
            pickle.dump(self.rows, self.file)
            self.rows, self.characters = [], 0

    def unload(self) -> Iterator[tuple]:
        """The rows from the last to the first; the stack is empty afterwards."""
        yield from reversed(self.rows)
        for at in reversed(self.blocks):
            self.file.seek(at)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()
        self.__init__(self.block_characters)


def fault_of(text: str, again: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    end = text.rstrip(WHITE)[-1:]
    return BLANK if not end else DUPLICATE if again else None if end in ".!?" else TRUNCATED


def edit_stream(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``id, step, edit, fault, turn, old role, role, text`` for turns sorted from last to first.

    A turn is ``(id, turn, role, text, again)``. The steps of each conversation come out in order.
    """
    stack = Stack()
    for conversation, rows in groupby(turns, itemgetter(0)):
        costs = AT_END
        for _, turn, role, text, again in rows:
            fault = fault_of(text, again)
            costs, edits = best_edits(costs, role[:1], fault)
            stack.push((edits, fault, turn, role, text), len(text))
        before, step = NOTHING, 0
        for edits, fault, turn, role, text in stack.unload():
            while edits[before] == INSERT:
                before, step = FOLLOWING[before], step + 1
                yield conversation, step, INSERT, None, None, None, ROLES[before], ""
            edit, new_role, step = edits[before], role, step + 1
            if edit == KEEP:
                before = KEPT[before, role[:1]]
            elif edit == REROLE:
                before = FOLLOWING[before]
                new_role = ROLES[before]
            yield conversation, step, edit, fault, turn, role, None if edit == DELETE else new_role, text
        while before in (SYSTEM, USER):
            before, step = FOLLOWING[before], step + 1
            yield conversation, step, INSERT, None, None, None, ROLES[before], ""


def summary_stream(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation about its faults, the edits and the repaired text."""
    for conversation, steps in groupby(edits, itemgetter(0)):
        faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        cost = illegal = distinct = 0
        first = last = initial = None
        audit, digest, empty = [], hashlib.sha256(), True
        for _, _, edit, fault, turn, old_role, role, text in steps:
            audit.append(edit)
            cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                    cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                if initial is not None and initial + old_role[:1] not in LEGAL_NEIGHBOURS:
                    illegal += 1
                initial = old_role[:1]
                if turn is not None:
                    first = turn if first is None else first
                    distinct += turn != last
                    last = turn
            if edit != DELETE:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conversation, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _streamed(turns: DataFrame, steps, schema: str, id_column: str, rows_per_batch: int = 2000) -> DataFrame:
    """``steps`` over each partition's turns, which are sorted from the last to the first."""
    rows = turns.select(
        F.col(id_column).alias("id"),
        "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    ).repartition("id")
    # The same partitions serve the search for repeated turns.
    same = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    # Among equal rows of one turn, the one that isn't a repeat is the first of them.
    order = (F.col("turn").desc_nulls_last(), *(F.desc(c) for c in ("role", "text", "again")))
    rows = rows.sortWithinPartitions("id", *order)
    fields = turns.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        found, arrow = [], to_arrow_schema(fields)
        one_by_one = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for row in steps(one_by_one):
            found.append(row)
            if len(found) == rows_per_batch:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The cheapest edits of every conversation, one row per step, in the order of the result.

    ``<id>, step, edit, fault, turn, old_role, role, text``. ``edit`` is K (kept), R (new role),
    D (deleted, ``role`` is NULL) or I (inserted, only ``role`` is set). The repaired conversation
    is made of the rows with a role. Of equally cheap repairs, the one whose letters come first
    in the alphabet is taken.

    ``turns`` has the id and the columns ``turn`` (NULLs come first), ``role`` and ``text``; a NULL
    role or text counts as empty. A role is known by its first letter: s, u or a. Rows of one turn
    are taken by role and text. Other columns play no part.
    """
    kind, turn = (turns.schema[c].dataType.simpleString() for c in (id_column, "turn"))
    schema = f"id {kind}, step long, edit string, fault string, turn {turn}, old_role string, role string, text string"
    return _streamed(turns, edit_stream, schema, id_column).withColumnRenamed("id", id_column)


def repair_summaries(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation that :func:`repair_conversations` works on.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbouring roles out of order.
    ``cost`` and ``audit`` are those of the edits, and ``repaired_sha256`` is the digest of the
    repaired turns, each as ``role:text``, joined by line ends.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = f"id {turns.schema[id_column].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string"
    return _streamed(turns, lambda rows: summary_stream(edit_stream(rows)), schema, id_column).withColumnRenamed("id", id_column)
