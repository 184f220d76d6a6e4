"""Language prototypes: accuracy on held-out documents and odd texts."""

import os

from pyspark.sql import functions as F

from windlytics.llm.language_id import document_languages, identify_languages, train_prototypes

SAMPLES = [("the cat sat on the mat with the other cat", "en"), ("der Hund und die Katze schlafen auf dem Bett", "de")]


def test_odd_texts(spark):
    prototypes = train_prototypes(spark.createDataFrame(SAMPLES * 3 + [("x y", None), (None, "fr"), ("12", "es")],
                                                        "text string, lang string"))
    assert list(prototypes) == ["de", "en"]
    texts = [None, "", "12 !!", "the hat of the cat", "und der Hund", "the cat " * 50_000, "日本"]
    docs = spark.createDataFrame([(t, 1.0) for t in texts], "text string, score double")
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, prototypes).collect()}
    assert [got[t][0] for t in texts[:6]] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= s <= 1 for _, s in got.values()) and got["日本"][0] in ("de", "en")
    assert identify_languages(docs.limit(0), prototypes).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}


def test_held_out_accuracy(spark, medium_tables):
    truth = spark.read.parquet(os.path.join(medium_tables, "documents.parquet")).select("doc_id", "lang")
    scored = document_languages(spark, medium_tables).where("held_out").join(truth, "doc_id")
    right, total = scored.agg(F.sum(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert total > 150 and right / total > 0.97
