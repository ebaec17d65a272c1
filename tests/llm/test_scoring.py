"""Trained classifiers on held-out texts that the test makes up."""

import random

from pyspark.sql import functions as F

from tidemark.llm import language, toxicity

SYLLABLES = {"aa": "ka lo mi ter".split(), "bb": "zu schi wen öd".split()}


def _text(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_unseen_texts(spark, documents):
    rng = random.Random(1)
    langs = [rng.choice("ab") * 2 for _ in range(200)]
    model = language.fit(documents([_text(rng, l) for l in langs] + [None, "x"], lang=[*langs, "aa", None]))
    texts = [_text(rng, l, 8) for l in langs] + [None, "", "123 !?", "a" * 2_000_000]
    got = {r.doc_id: r for r in language.identify(spark, documents(texts), model).collect()}
    assert [got[n].lang_pred for n in range(200)] == langs
    assert [(got[n].lang_pred, got[n].score) for n in (200, 201, 202)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_without_training_rows(spark, documents):
    rows = documents(["some text"], lang=[None])
    assert [r.lang_pred for r in language.identify(spark, rows, language.fit(rows)).collect()] == ["und"]


def test_toxicity_of_unseen_texts(spark, documents):
    rng = random.Random(2)
    insult = lambda text: text + " " + rng.choice(["vilegrub", "rottenhusk"]) + " " + _text(rng, "aa", 3)
    toxic = [n % 3 == 0 for n in range(300)]
    make = lambda: [insult(_text(rng, "aa", 40)) if t else _text(rng, "aa", 40) for t in toxic]
    labels = spark.createDataFrame([(n, int(t)) for n, t in enumerate(toxic)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents(make()), labels)
    got = {r.doc_id: r.score for r in toxicity.score(spark, documents([*make(), None, ""]), model).collect()}
    assert sum((got[n] >= 0.5) == t for n, t in enumerate(toxic)) >= 295
    assert got[300] == got[301] and 0 <= got[300] <= 1


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents(["a b"]), labels)
    assert [r.score for r in toxicity.score(spark, documents(["a b"]), model).collect()] == [0.5]


def test_toxicity_learns_from_3000_documents_of_a_class(spark):
    ranked = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(n, "vilegrub" if k < 2000 else "rottenhusk", 1) for k, n in enumerate(ranked)] + [(n, "kalomi", 0) for n in range(3000, 6000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(known.drop("toxic"), known.drop("text"))
    new = spark.createDataFrame([(1, "rottenhusk"), (2, "zuschiwen")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(spark, new, model).collect()}
    assert got[1] > got[2] + 0.1
