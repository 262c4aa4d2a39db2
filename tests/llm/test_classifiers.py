"""Language, toxicity and quality: held-out accuracy on small texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vaultline.llm.language import UNDETERMINED, fit_language_model, language_of
from vaultline.llm.quality import fit_quality_model, quality_of
from vaultline.llm.toxicity import (
    INSULT,
    NEGATION,
    OTHER,
    REPORT,
    TARGET,
    THREAT,
    clause_score,
    fit_toxicity_model,
    measures,
    toxicity_of,
)

WORDS = {
    "en": "the house stands near a river where people walk every morning with their dogs".split(),
    "de": "das alte haus steht neben dem fluss und viele leute gehen dort jeden morgen spazieren".split(),
}
ODD = [(9001, None), (9002, ""), (9003, "12 34 !?"), (9004, "x"), (9005, "the river " * 60_000)]


def _texts(n, seed=1):
    rng = random.Random(seed)
    return [(i, lang, " ".join(rng.choices(WORDS[lang], k=30))) for i in range(n) for lang in [("en", "de")[i % 2]]]


def test_language_of_held_out_and_odd_texts(spark):
    rows = spark.createDataFrame(_texts(300), "doc_id long, lang string, text string")
    model = fit_language_model(rows.filter("doc_id < 200"))
    found = rows.filter("doc_id >= 200").select("lang", language_of(F.col("text"), model)["language"].alias("found"))
    assert found.filter("lang = found").count() >= 98
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: r.f for r in odd.select("doc_id", language_of(F.col("text"), model).alias("f")).collect()}
    assert [got[i].language for i in (9001, 9002, 9003)] == [UNDETERMINED] * 3
    assert got[9005].language == "en" and 0.5 < got[9005].score <= 1


def test_language_without_labels_is_undetermined(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert rows.select(language_of(F.col("text"), fit_language_model(none))["language"]).head()[0] == UNDETERMINED


def test_grammar_weighs_clauses():
    def score(*symbols):
        return clause_score([(s, 1.0) for s in symbols])[0]

    assert score(TARGET, OTHER, INSULT) > score(OTHER, INSULT) > score(NEGATION, OTHER, INSULT) > 0
    assert score(REPORT, TARGET, INSULT) < score(TARGET, INSULT)
    assert score(INSULT, TARGET) == pytest.approx(score(TARGET, INSULT))
    assert score(THREAT) == 0 < score(TARGET, THREAT)
    assert score(THREAT, TARGET) == score(THREAT, OTHER, OTHER, TARGET) == score(TARGET, THREAT)
    assert score(THREAT, *[OTHER] * 9, TARGET) == score(NEGATION, THREAT, TARGET) == 0


def test_clauses_go_on_across_pieces():
    # Made-up abuse: only the words in this table carry a meaning for the grammar.
    meaning = {"you": (TARGET, 1.0), "never": (NEGATION, 1.0), "said": (REPORT, 1.0), "kill": (THREAT, 1.0), "grobnik": (INSULT, 3.0)}
    rng = random.Random(5)
    for _ in range(200):
        words = rng.choices([*meaning, "river", "house"], k=rng.randrange(40))
        text = "".join(w + rng.choice([" ", " ", " ", ". ", "!\n", "2", ";"]) for w in words)
        whole = measures(text, lambda w: meaning.get(w, (OTHER, 1.0)))
        for length in (1, 7, 50):
            assert measures(text, lambda w: meaning.get(w, (OTHER, 1.0)), length) == pytest.approx(whole)


def test_toxicity_learns_insults(spark):
    # The insult is a made-up word; what it marks is only a label of the test.
    rng = random.Random(2)
    rows = []
    for i, _, text in _texts(400):
        toxic = int(i % 4 == 0)
        words = text.split()
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grobnik" + rng.choice(["", "s", "en"]))
        rows.append((i, toxic, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    model = fit_toxicity_model(table.filter("doc_id < 300"))
    rest = table.filter("doc_id >= 300").select("toxic", toxicity_of(F.col("text"), model).alias("p"))
    assert rest.filter("(p >= 0.5) = (toxic = 1)").count() == 100
    odd = spark.createDataFrame(ODD, "doc_id long, text string").select(toxicity_of(F.col("text"), model).alias("p"))
    assert all(0 <= r.p < 0.5 for r in odd.collect())


def test_quality_tells_markup_from_prose(spark):
    rows = [(i, int(i % 3 > 0), t if i % 3 else t.replace(" ", "%% ")) for i, _, t in _texts(300)]
    table = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    model = fit_quality_model(table.filter("doc_id < 200"))
    rest = table.filter("doc_id >= 200").select("quality", quality_of(F.col("text"), model).alias("p"))
    assert rest.filter("(p >= 0.5) = (quality = 1)").count() >= 98
    odd = spark.createDataFrame(ODD, "doc_id long, text string").select(quality_of(F.col("text"), model).alias("p"))
    assert all(0 <= r.p <= 1 for r in odd.collect())
    none = fit_quality_model(table.limit(0))
    assert table.limit(1).select(quality_of(F.col("text"), none)).head()[0] == 0.5
