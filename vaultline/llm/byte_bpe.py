"""Byte-level BPE encoding and decoding of whole texts by batched merge rounds.

Texts are cut into words. The symbols of all words not seen before lie in one flat array.
In each round the lowest-ranked pair of every word is found by binary search over the sorted
keys of all known pairs, and merged wherever it stands in that word. A pair's merge comes after
the merges that make its two halves, so merging all places of a pair at once gives the same
ids as merging them one by one. Frequent words are remembered with their ids.

Ids are stored as little-endian unsigned 32-bit numbers in a binary column.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE cuts a text into words: contractions, letters, digits and other signs, each
# with one space before it, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word goes on from other characters into white space, so a text may be cut there.
BETWEEN_WORDS = regex.compile(r"(?<=\S)(?=\s)")
STRETCH = 1 << 20
REMEMBERED = 250_000
SHORT = 40
NO_PAIR = np.iinfo(np.int64).max


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for the definition of a byte-level BPE tokenizer (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        signs, vocabulary = _byte_signs(), spec["model"]["vocab"]
        self.definition = definition
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        spelled = {i: bytes(map(signs.__getitem__, token)) for token, i in vocabulary.items()}
        spelled |= {i: content.encode() for content, i in self.special.items()}
        self.pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.byte_ids = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocabulary[sign]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = len(self.pieces)
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank_of_key = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.known: dict[str, bytes] = {}
        self.classed: set[str] = set()
        self._library = None

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place ``at``; ``NO_PAIR`` where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self.width + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.rank_of_key[found], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (none may be empty)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = self._ranks(symbols, word, np.arange(len(symbols)))
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            keep = lowest < NO_PAIR
            if not keep.all():
                finished.append((word[~keep], symbols[~keep]))
            at = np.flatnonzero(keep & (ranks == lowest))
            # In a run of one symbol the pairs overlap; from the left, every other one is merged.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - first) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            if len(now):
                changed = np.concatenate([now, now[now > 0] - 1])
                ranks[changed] = self._ranks(symbols, word, changed)
        word = np.concatenate([w for w, _ in finished])
        ids = np.concatenate([s for _, s in finished])[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _words(self, text: str) -> list[str]:
        unseen = set(text).difference(self.classed)
        if not any(unicodedata.category(c) == "Cn" for c in unseen):
            self.classed |= unseen
            return WORDS.findall(text)
        # Libraries disagree on characters that Python's Unicode tables don't know yet; the
        # tokenizer's own cutter decides.
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(self.definition).pre_tokenizer
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def _parts(self, text: str) -> Iterator[list[str] | bytes]:
        """The words of each stretch of the text, and the ids of special tokens between them."""
        at = 0
        while at < len(text):
            special = self.specials.search(text, at) if self.specials else None
            stop = special.start() if special else len(text)
            while at < stop:
                cut = BETWEEN_WORDS.search(text, at + STRETCH, stop) if stop - at > STRETCH else None
                end = cut.start() if cut else stop
                yield self._words(text[at:end])
                at = end
            if special:
                yield np.array([self.special[special.group()]], "<u4").tobytes()
                at = special.end()

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))

    def encode(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """The ids of each text. Unknown words of many texts are merged together."""
        waiting: list[list[list[str] | bytes]] = []
        words: set[str] = set()
        size = 0

        def flush() -> Iterator[bytes]:
            nonlocal size
            self._learn(words)
            known = self.known
            for parts in waiting:
                yield b"".join(p if isinstance(p, bytes) else b"".join(map(known.__getitem__, p)) for p in parts)
            waiting.clear()
            for w in words:
                if len(w) > SHORT:
                    del known[w]
            words.clear()
            size = 0
            if len(known) > REMEMBERED:
                known.clear()

        for text in texts:
            parts: list[list[str] | bytes] = []
            for part in self._parts(text or ""):
                if not isinstance(part, bytes):
                    words.update(part)
                    if text and len(text) > STRETCH:  # a long text is turned into ids stretch by stretch
                        self._learn(words)
                        part = b"".join(map(self.known.__getitem__, part))
                parts.append(part)
            waiting.append(parts)
            size += len(text or "")
            if size > STRETCH:
                yield from flush()
        yield from flush()

    def decode(self, ids: bytes | None) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", errors="replace")


def encoded(text: Column, tokenizer_file: str) -> Column:
    """The ids of each whole text as binary; a null or empty text has none.

    The text of a special token in a text becomes that token. The tokenizer file is read where
    the job is started and sent to the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(definition)
        for texts in batches:
            yield pa.array(bpe.encode(t.as_py() for t in texts), pa.binary())

    return encode(text)


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """The text of binary ids as :func:`encoded` makes them; null gives an empty text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(definition)
        for rows in batches:
            yield pa.array([bpe.decode(i.as_py()) for i in rows], pa.string())

    return decode(ids)
