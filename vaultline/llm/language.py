"""Language identification: averaged subword embeddings and a linear softmax.

Every run of three and four bytes inside a word, word ends included, is hashed to a row of
an embedding table. The rows of a text are averaged and a linear layer with softmax gives
one probability per language. Both layers are trained by stochastic gradient descent on a
bounded sample; a temperature and a rejection threshold are then set on rows held back
from training.

Averaging and the linear layer commute, so prediction adds up one small vector per subword
and runs over texts of any length in pieces of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.steps import fitting_rows, utf8, windows

BUCKETS = 1 << 14
PIECE = 1 << 18
UNDETERMINED = "und"

# Bytes as the subwords see them: ASCII letters in lower case, other ASCII as a space.
_SEEN = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: one row per bucket (the last one is zero), one column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of the subwords of one piece of text; ``BUCKETS`` where a run crosses words."""
    seen = _SEEN[data]
    if len(seen) < 4:
        seen = np.concatenate([seen, np.full(4 - len(seen), 32, np.uint32)])
    a, b, c, d = seen[:-3], seen[1:-2], seen[2:-1], seen[3:]
    three = a | b << 8 | c << 16
    four = three | d << 24
    out = np.empty((2, len(a)), np.int32)
    out[0] = (three * np.uint32(2654435761)) >> 18
    out[1] = (four * np.uint32(2246822519)) >> 18
    out[0][b == 32] = BUCKETS
    out[1][(b == 32) | (c == 32)] = BUCKETS
    return out.ravel()


def _sums(data: np.ndarray, start: int, end: int, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Summed weights of the subwords between two offsets, and how many there are."""
    total, n = np.zeros(weights.shape[1]), 0
    for lo, hi in windows(start, end, PIECE, 3):
        counts = np.bincount(subwords(data[lo:hi]), minlength=BUCKETS + 1)
        total += counts @ weights
        n += int(counts[:BUCKETS].sum())
    return total, n


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    rows: int = 4000,
    chars: int = 2000,
    width: int = 16,
    steps: int = 1000,
    rate: float = 20.0,
) -> LanguageModel:
    """Fit on about ``rows`` labelled rows, each cut to an excerpt of ``chars`` characters.

    Rows with a null text or language are passed over. With no usable row the model knows
    no language and every text is undetermined.
    """
    texts, labels = fitting_rows(labelled, id_column, text_column, language_column, rows, chars)
    languages = sorted(set(labels.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0, 0.0)
    y = np.searchsorted(languages, labels)
    bags = []
    for text in texts:
        found, n = np.unique(subwords(np.frombuffer(text.encode(), np.uint8)), return_counts=True)
        n = np.where(found == BUCKETS, 0, n)
        bags.append((found, n / max(n.sum(), 1)))
    rng = np.random.default_rng(11)
    order = rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    table = rng.normal(0, 0.1, (BUCKETS + 1, width))
    layer = rng.normal(0, 0.1, (width, len(languages)))
    bias = np.zeros(len(languages))

    def average(rows_: np.ndarray) -> np.ndarray:
        return np.stack([share @ table[found] for found, share in (bags[i] for i in rows_)])

    for at in range(steps):
        batch = rng.choice(train, 32)
        step = rate * (1 - at / steps)
        mean = average(batch)
        error = _softmax(mean @ layer + bias)
        error[np.arange(len(batch)), y[batch]] -= 1
        error /= len(batch)
        back = error @ layer.T
        layer -= step * 0.1 * mean.T @ error
        bias -= step * 0.01 * error.sum(axis=0)
        for k, g in zip(batch, back, strict=True):
            found, share = bags[k]
            table[found] -= step * share[:, None] * g

    held = held if len(held) else train
    logits, truth = average(held) @ layer + bias, y[held]
    spans = np.geomspace(0.05, 5, 40)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in spans]
    temperature = float(spans[int(np.argmin(loss))])
    chances = _softmax(logits / temperature)
    sure, right = chances.max(axis=1), chances.argmax(axis=1) == truth
    by = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(right[by]) / np.arange(1, len(by) + 1) >= 0.99)
    threshold = float(sure[by][good[-1]]) if len(good) else 1.0
    weights = table @ layer
    weights[BUCKETS] = 0
    return LanguageModel(languages, weights, bias, temperature, threshold)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``language, score, confident`` for each whole text.

    ``language`` is a learned value, or ``und`` with score 0 where the text is null or
    holds no letter. ``score`` is the calibrated probability of ``language``.
    ``confident`` is false where that probability is under the rejection threshold, above
    which 99% of the held-back rows were right.
    """
    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        names, scores = [], np.zeros(len(texts))
        for i in range(len(texts)):
            total, n = _sums(data, offsets[i], offsets[i + 1], model.weights)
            chance = _softmax((total / max(n, 1) + model.bias) / model.temperature)
            best = int(chance.argmax())
            names.append(model.languages[best])
            scores[i] = chance[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("confident"))
    if not model.languages:
        return nothing
    found = predict(F.coalesce(text, F.lit("")))
    known = F.struct(
        found["language"].alias("language"), found["score"].alias("score"), (found["score"] >= model.threshold).alias("confident")
    )
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), known).otherwise(nothing)
