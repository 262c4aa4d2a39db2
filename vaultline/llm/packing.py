"""Packing of tokenised documents into sequences of fixed length by the sum-of-squares rule.

Every document is turned into token ids and closed by an end id. Pieces are placed one by
one where the sum of the squared numbers of open sequences per remaining gap becomes
smallest. That keeps all gaps about equally common, so that some open sequence fits almost
any later piece. Shards of bounded size are packed on their own, which leaves a few open
sequences per shard.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.steps import stored

END_ID = 0
REMEMBERED = 1_000_000
SHORT = 40
STRETCH = 1 << 20
SPACE = re.compile(r"[ \t\n\r]")
LAST_SPACE = re.compile(r"[ \t\n\r][^ \t\n\r]*\Z")

# Latin letters, digits and ASCII punctuation other than apostrophes and ``<``, which open
# contractions and special tokens. Texts of these alone are read word by word.
LETTERS = "a-zß-öø-ÿ"
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-;=-@\[-`{-~ \n]*")
WORDS = re.compile(rf"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9 \n]+")


class TextTokens:
    """Token ids of texts, with the ids of words seen before remembered.

    The tokenizer must drop spaces and line ends and cut at them, as word-level BPE does.
    Plain texts skip its general normalising: their words go to its BPE model at once. The
    first ones are done both ways, and should any differ, all texts take the general way.
    """

    def __init__(self, tokenizer, checked: int = 20):
        self.tokenizer = tokenizer
        self.checked = checked
        self.plain = True
        self.known: dict[str, bytes] = {}
        cut = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda c: [(c, None)]
        letters = [chr(c) for c in range(33, 256) if PLAIN.fullmatch(chr(c))]
        self.spelling = str.maketrans({c: "".join(piece for piece, _ in cut(c)) for c in letters})

    def _general(self, text: str) -> bytes:
        """Ids by the tokenizer itself, in stretches cut at white space only, so that no word is split."""
        out, at = [], 0
        while at < len(text):
            end = at + STRETCH
            if end < len(text):
                cut = LAST_SPACE.search(text, at + 1, end) or SPACE.search(text, end)
                end = cut.start() if cut else len(text)
            out += self.tokenizer.encode(text[at:end], add_special_tokens=False).ids
            at = end
        return array("I", out).tobytes()

    def _by_word(self, text: str) -> bytes:
        words, known = WORDS.findall(text.lower()), self.known
        new = set(words).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(words)
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        for word in new:
            known[word] = array("I", [t.id for t in tokenize(word.translate(spelling))]).tobytes()
        out = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > SHORT:
                del known[word]
        return out

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit numbers in the machine's byte order, end id included."""
        end = array("I", [END_ID]).tobytes()
        if not (self.plain and PLAIN.fullmatch(text)):
            return self._general(text) + end
        found = self._by_word(text)
        if self.checked:
            self.checked -= 1
            if found != (sure := self._general(text)):
                self.plain = False
                return sure + end
        return found + end


def _pieces(ids: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Piece number, start, length and CRC-32 of each stretch of at most ``length`` ids."""
    for piece, at in enumerate(range(0, len(ids), 4 * length)):
        part = ids[at : at + 4 * length]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, in the order given."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones don't count
    opened: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequence, offset, n = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # Moving a sequence from gap g to g - size changes the sum by 2 (count[g - size] - count[g] + 1);
        # at g - size = 0 the sequence is full and only leaves.
        change = count[: capacity + 1 - size] - count[size:] + 1
        change[0] = -count[size]
        change[count[size:] == 0] = capacity * len(sizes) + 1
        best = int(change.argmin())
        fresh = count[capacity - size] + 1 if size < capacity else 0
        if count[best + size] and change[best] <= fresh:
            gap = best + size
            which, at = opened[gap].pop()
            count[gap] -= 1
        else:
            gap, which, at, n = capacity, n, 0, n + 1
        sequence[i], offset[i] = which, at
        if gap > size:
            opened[gap - size].append((which, at + size))
            count[gap - size] += 1
    return sequence, offset


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """``<id>, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece.

    Only documents of over ``length`` ids are cut. A null text counts as empty; an empty
    text is its end id alone. Rows with equal ids are packed like any others. Other
    columns play no part. The tokenizer file is read where the job is started and sent to
    the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = documents.schema[id_column].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokens = TextTokens(Tokenizer.from_str(definition))
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                for piece in _pieces(tokens.ids(text.as_py()), length):
                    rows.append(row)
                    found.append(piece)
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pieces = stored(texts.mapInArrow(cut, schema), "pieces")
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = sum_of_squares(shard["length"].to_numpy(), length)
        shard["sequence_id"] = sequence + (shard["shard"].to_numpy() << 32)
        shard["offset"] = offset
        return shard.drop(columns="shard")

    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)).cast("long"))
        .groupBy("shard")
        .applyInPandas(pack, schema + ", sequence_id long, offset long")
        .withColumnRenamed("id", id_column)
    )
