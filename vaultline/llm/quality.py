"""Text quality: a small convolutional network over bytes, trained with numpy.

A text is read as UTF-8 bytes in overlapping chunks that together cover all of it. In each
chunk every learned filter slides over the bytes and keeps its strongest response. The
responses are averaged over the chunks and a linear layer turns them into one probability,
so a text's length alone moves nothing.

A filter over eight bytes is a table with one weight per place and byte value. Applying it
takes eight table lookups per byte, and training moves only the entries behind the
strongest response of each chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.steps import fit_logistic, fitting_rows, utf8, windows

WIDTH = 8
FILTERS = 8
CHUNK = 1024
GROUP = 32


@dataclass(frozen=True)
class QualityModel:
    """``filters``: place x byte value x filter; ``layer``: one weight per filter, then the bias."""

    filters: np.ndarray
    layer: np.ndarray


def _chunks(data: np.ndarray) -> np.ndarray:
    """Rows of ``CHUNK`` bytes, each ``WIDTH - 1`` bytes into the next; zeros fill the last."""
    step = CHUNK - WIDTH + 1
    n = max(1, -(-(len(data) - WIDTH + 1) // step))
    padded = np.zeros(n * step + WIDTH - 1, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def _responses(chunks: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Response of each filter at each place of each chunk."""
    places = chunks.shape[1] - WIDTH + 1
    seen = chunks.astype(np.intp)
    out = np.take(filters[0], seen[:, :places], axis=0)
    for k in range(1, WIDTH):
        out += np.take(filters[k], seen[:, k : k + places], axis=0)
    return out


def _strongest(responses: np.ndarray) -> np.ndarray:
    """Maximum over the places, found by folding their range in half again and again."""
    while (n := responses.shape[1]) > 1:
        half = (n + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, n - half :])
    return responses[:, 0]


def _pooled(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Strongest responses per chunk, averaged over the chunks of a whole text."""
    total, n = np.zeros(filters.shape[2]), 0
    for lo, hi in windows(0, len(data), GROUP * (CHUNK - WIDTH + 1) + WIDTH - 1, WIDTH - 1):
        best = np.maximum(_strongest(_responses(_chunks(data[lo:hi]), filters)), 0)
        total += best.sum(axis=0)
        n += len(best)
    return total / max(n, 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_quality_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rows: int = 4000,
    chars: int = 2000,
    passes: int = 8,
    rate: float = 0.05,
) -> QualityModel:
    """Fit on about ``rows`` labelled rows (1 good, 0 not), each cut to ``chars`` characters.

    Rows with a null text or label are passed over. The rarer label weighs more while the
    filters are learned; the last layer is then fitted to the labels as they are, so that
    the output is a probability. Without labels the model answers 0.5.
    """
    texts, labels = fitting_rows(labelled, id_column, text_column, label_column, rows, chars)
    rng = np.random.default_rng(5)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    layer = np.append(rng.normal(0, 0.5, FILTERS), 0.0)
    if len(labels) == 0:
        return QualityModel(filters, np.zeros(FILTERS + 1))
    y = (labels == 1).astype(float)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
    square_f, square_l = np.full(filters.shape, 1e-6, np.float32), np.full(layer.shape, 1e-6)
    for _ in range(passes):
        order = rng.permutation(len(y))
        for i in range(0, len(y), 16):
            step_f, step_l = np.zeros_like(filters), np.zeros_like(layer)
            for k in order[i : i + 16]:
                if not len(data[k]):
                    continue
                chunks = _chunks(data[k])
                chunks = chunks[rng.integers(len(chunks))][None]
                found = _responses(chunks, filters)[0]
                at = found.argmax(axis=0)
                best = np.maximum(found[at, np.arange(FILTERS)], 0)
                error = weight[k] * (_sigmoid(best @ layer[:-1] + layer[-1]) - y[k])
                step_l += error * np.append(best, 1.0)
                back = np.where(best > 0, error * layer[:-1], 0)
                for j in range(WIDTH):
                    np.add.at(step_f[j], (chunks[0, at + j], np.arange(FILTERS)), back)
            square_f += step_f**2
            square_l += step_l**2
            filters -= (rate * step_f / np.sqrt(square_f)).astype(np.float32)
            layer -= rate * step_l / np.sqrt(square_l)
    x = np.array([np.append(_pooled(d, filters), 1.0) for d in data])
    return QualityModel(filters, fit_logistic(x, y))


def quality_of(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a whole text is good; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        x = np.array([_pooled(data[offsets[i] : offsets[i + 1]], model.filters) for i in range(len(texts))])
        return pa.array(_sigmoid(x.reshape(len(texts), -1) @ model.layer[:-1] + model.layer[-1]))

    return score(F.coalesce(text, F.lit("")))
