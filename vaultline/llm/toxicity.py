"""Toxicity: a weighted finite-state grammar over the clauses of a text.

Words are first read as symbols: insult, threat, target (who is addressed), negation,
reported speech, or other. Three transducers then rewrite the symbols of a clause one
after the other, and are composed into a single one before use:

* *negation* softens an insult or a threat that closely follows a negation;
* *reported speech* softens those that follow a verb of saying;
* *address* scores what is left: an insult aimed at somebody counts more than one in
  passing, and a threat counts only when it is aimed at somebody, who may be named before
  it or within the next few words.

Which words insult is learned from labelled texts, in any language: whole words and word
beginnings that occur in toxic texts far more often than chance allows, with the log of
their odds as weight. A text's score rises with the weight of its matched clauses, both in
total and against its length; the two factors are fitted by logistic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.steps import fit_logistic, fitting_rows

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT, SOFT_THREAT, SOFT_INSULT = range(8)

# Function words of the grammar in English, German, French and Spanish.
TARGETS = "you your yours he she they him her them du dich dir dein ihr euch tu toi vous ton votre tú ti usted eres"
NEGATIONS = "not never no isn aren nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote called quoted claimed sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"
THREATS = "kill hurt destroy burn beat stab shoot töten umbringen verprügeln tuer frapper brûler matar golpear quemar"

CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+")
WORD_END = re.compile(r"[\W\d_]")
PIECE = 1 << 18
CLAUSE_START = (0, 1.0)  # state of the grammar, weight of the last insult or threat


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols: ``moves[state, symbol]`` is (next state, symbol out, weight).

    A pair without an entry keeps the symbol at weight 0 and moves to ``falls[state]``.
    """

    moves: dict[tuple[int, int], tuple[int, int, float]]
    falls: dict[int, int]

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.moves.get((state, symbol), (self.falls.get(state, state), symbol, 0.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``second``; weights add up."""
    numbers: dict[tuple[int, int], int] = {(0, 0): 0}
    moves, todo = {}, [(0, 0)]
    while todo:
        here = todo.pop()
        for symbol in range(8):
            a, middle, wa = first.step(here[0], symbol)
            b, out, wb = second.step(here[1], middle)
            if (a, b) not in numbers:
                numbers[(a, b)] = len(numbers)
                todo.append((a, b))
            moves[(numbers[here], symbol)] = (numbers[(a, b)], out, wa + wb)
    return Transducer(moves, {})


def _softening(trigger: int, reach: int) -> Transducer:
    """Insults and threats within ``reach`` words after ``trigger`` become soft ones."""
    moves = {}
    for state in range(reach + 1):
        moves[(state, trigger)] = (reach, trigger, 0.0)
        if state:
            moves[(state, INSULT)] = (state - 1, SOFT_INSULT, 0.0)
            moves[(state, THREAT)] = (state - 1, SOFT_THREAT, 0.0)
    return Transducer(moves, {state: max(0, state - 1) for state in range(reach + 1)})


def _address(reach: int) -> Transducer:
    """Who is addressed: nobody so far (with or without an insult, and with a threat that
    still waits ``reach`` words or less for its target), or somebody."""
    addressed = 2 * (reach + 1)
    moves = {
        (addressed, INSULT): (addressed, INSULT, 1.5),
        (addressed, SOFT_INSULT): (addressed, SOFT_INSULT, 0.4),
        (addressed, THREAT): (addressed, THREAT, 1.0),
    }
    falls = {addressed: addressed}
    for waiting in range(reach + 1):
        for insulted in (0, 1):
            state, later = 2 * waiting + insulted, 2 * max(0, waiting - 1)
            falls[state] = later + insulted
            moves[(state, INSULT)] = (later + 1, INSULT, 1.0)
            moves[(state, SOFT_INSULT)] = (later + insulted, SOFT_INSULT, 0.4)
            moves[(state, THREAT)] = (2 * reach + insulted, THREAT, 0.0)
            moves[(state, TARGET)] = (addressed, TARGET, 0.5 * insulted + 1.0 * (waiting > 0))
    return Transducer(moves, falls)


GRAMMAR = compose(compose(_softening(NEGATION, 2), _softening(REPORT, 8)), _address(4))


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: weight of each insulting word (``=word``) or word beginning (``beginning``)."""

    terms: dict[str, float]
    factors: tuple[float, ...]


def _keys(word: str) -> list[str]:
    """A word and its beginnings of four to six letters, the most specific first."""
    return ["=" + word, *(word[:n] for n in (6, 5, 4) if len(word) > n)]


def _reader(terms: dict[str, float]):
    """A cached function from a word to its symbol and weight."""
    fixed = {w: s for s, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words.split()}

    @lru_cache(maxsize=200_000)
    def read(word: str) -> tuple[int, float]:
        weight = next((terms[k] for k in _keys(word) if k in terms), 0.0)
        return (INSULT, weight) if weight else (fixed.get(word, OTHER), 1.0)

    return read


def clause_score(symbols: list[tuple[int, float]], begun: tuple[int, float] = CLAUSE_START) -> tuple[float, tuple[int, float]]:
    """The weight of a clause: what the grammar gives each word times the word's own weight.

    Also returns how far the grammar got, from which the rest of the clause can go on.
    """
    (state, last), total = begun, 0.0
    for symbol, weight in symbols:
        last = weight if symbol in (INSULT, THREAT) else last
        state, _, factor = GRAMMAR.step(state, symbol)
        if factor:
            total += factor * last
    return total, (state, last)


def _pieces(text: str, length: int):
    """A text in pieces of about ``length`` characters that never end inside a word."""
    at = 0
    while at < len(text):
        end = WORD_END.search(text, at + length)
        end = end.start() if end else len(text)
        yield text[at:end]
        at = end


def measures(text: str, read, piece_length: int = PIECE) -> tuple[float, float]:
    """Summed clause weights of a text, and its number of words.

    Long texts are read in pieces to bound memory; a clause goes on in the next piece, so
    the pieces' length doesn't change the result.
    """
    score, words, begun = 0.0, 0, CLAUSE_START
    for piece in _pieces(text.lower(), piece_length):
        found = WORD.findall(piece)
        words += len(found)
        if len(text) <= piece_length and all(read(w)[0] < THREAT for w in set(found)):
            continue
        for i, clause in enumerate(CLAUSE_END.split(piece)):
            weight, begun = clause_score([read(w) for w in WORD.findall(clause)], CLAUSE_START if i else begun)
            score += weight
    return score, float(words)


def _inputs(score: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(score), np.log1p(score), np.log1p(100 * score / np.maximum(words, 20))], axis=-1)


def _learn_terms(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Terms whose share of toxic texts can't be chance, given how many terms were tried."""
    with_term = {True: Counter(), False: Counter()}
    for label in (True, False):
        for i in np.flatnonzero(toxic == label):
            found = {k for w in set(WORD.findall(texts[i].lower())) for k in _keys(w)}
            # Only terms of toxic texts can become insults; the rest need no count.
            with_term[label].update(found if label else found & with_term[True].keys())
        if label:
            with_term[True] = Counter({k: n for k, n in with_term[True].items() if n >= 3})
    n1, n0 = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    base, least = n1 / (n1 + n0), 2 * math.log(max(len(with_term[True]), 2))
    terms = {}
    for k, p in with_term[True].items():
        q = with_term[False][k]
        share = p / (p + q)
        evidence = 2 * (p * math.log(share / base) + (q * math.log((1 - share) / (1 - base)) if q else 0))
        weight = math.log((p + 0.5) / (n1 + 1)) - math.log((q + 0.5) / (n0 + 1))
        if share > base and evidence > least and weight > 2:
            terms[k] = min(weight, 5.0)
    return terms


def fit_toxicity_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rows: int = 8000,
    chars: int = 8000,
) -> ToxicityModel:
    """Fit on about ``rows`` labelled rows (1 toxic, 0 not), each cut to ``chars`` characters.

    Rows with a null text or label are passed over. Without labels of both kinds no term
    is learned and only threats count.
    """
    texts, labels = fitting_rows(labelled, id_column, text_column, label_column, rows, chars)
    toxic = labels == 1
    if len(labels) == 0 or toxic.all() or not toxic.any():
        return ToxicityModel({}, (-3.0, 1.5, 0.5))
    terms = _learn_terms(texts, toxic)
    read = _reader(terms)
    x = _inputs(*np.array([measures(t, read) for t in texts]).T)
    return ToxicityModel(terms, tuple(fit_logistic(x, toxic.astype(float)).tolist()))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a whole text is toxic; a null text counts as empty."""
    read = None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        nonlocal read
        read = read or _reader(model.terms)
        x = _inputs(*np.array([measures(t.as_py(), read) for t in texts] or np.zeros((0, 2))).reshape(-1, 2).T)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.factors), -30, 30))))

    return score(F.coalesce(text, F.lit("")))
