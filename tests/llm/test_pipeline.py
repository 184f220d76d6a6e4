"""The stages on a few documents made up for the test."""

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from windlytics.llm.simhash import keep_one_of_each_group


def test_stages_take_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words = [f"{a}{b}é" for a in "bcdfghjklmn" for b in ("alo", "imu", "ore", "une")]
    rng = np.random.default_rng(0)
    say = lambda n: " ".join(rng.choice(words, n))
    passage, question, base = say(100), say(20), say(200)
    texts = [None, "12 !", base, base, base + " bore", say(60) + passage, passage + say(70), say(30) + " " + question + " " + say(30), say(90)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        rows = {r["doc_id"]: r for r in kept.collect()}
        ids.append(sorted(rows))
    assert ids == [[2, 3, 4, 5, 6, 7, 8]] + [[2, 5, 6, 7, 8]] * 3
    assert rows[8]["text"] == texts[8] and question not in rows[7]["text"] and passage[:350] not in rows[5]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {2, 5, 6, 7, 8} and len({r["sequence_id"] for r in packed}) == 1


@pytest.mark.parametrize("stage,operator", [("cut_repeated_passages", "remove_repeated_text"), ("cut_benchmark_passages", "find_contamination")])
def test_replaced_texts_are_carried_once(spark, tmp_path, monkeypatch, stage, operator):
    spark.createDataFrame([(1, "a question")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Some words", "en", 10), (2, None, None, None)], "doc_id bigint, text string, lang string, n_chars bigint")
    seen, run = [], getattr(corpus_pipeline, operator)
    monkeypatch.setattr(corpus_pipeline, operator, lambda rows, *args: seen.append(rows.schema) or run(rows, *args))
    kept = getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {(r["doc_id"], r["text"] or None, r["lang"]) for r in kept.collect()} == {(1, "Some words", "en"), (2, None, None)}
    assert seen[0]["document"].dataType.names == ["doc_id", "lang", "n_chars"]


@pytest.mark.parametrize("stage", ["cut_repeated_passages", "cut_benchmark_passages"])
def test_a_task_has_one_python_step(spark, tmp_path, stage):
    """Each Python step of a task runs in a process of its own, whose memory adds up over the cores."""
    spark.createDataFrame([(1, "a question")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Some words"), (2, None)], "doc_id bigint, text string")
    kept = getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_passages_of_fifty_words_are_cut(spark, tmp_path):
    """The passage is made up for the test; it has 51 words in 305 bytes."""
    rng = np.random.default_rng(2)
    say = lambda n: " ".join("".join(rng.choice(list("abcdefghijklmno"), 5)) for _ in range(n))
    passage = say(51)
    texts = [f"{say(30)} {passage} {say(30)}", f"{say(40)} {passage}", say(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = dict(map(tuple, corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()))
    assert kept == {i: text.replace(f" {passage}", "") for i, text in enumerate(texts)}


def test_texts_without_labels_stay(spark, tmp_path):
    texts = [None, "", "12 !", "a", "Some words", "日本"]
    for lang, ids in ((None, range(6)), ("en", [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0][:6])):
        docs = spark.createDataFrame([(i, t, lang) for i, t in zip(ids, texts, strict=True)], "doc_id bigint, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == {"a", "Some words", "日本"}


def test_one_row_of_repeated_and_null_ids_stays(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "A b c d e"), (None, "x y z"), (None, "x y z"), (1, "other words here now")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3], rows[5]], key=str)


CLASHING = ["score", "kept", "row", "_key", "n_bytes", "spans", "items", "lang_pred", "document", "learn", "text_key", "copies"]


def test_columns_with_the_names_of_results_come_back(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghijklmno"), 6)) for _ in range(4000)]
    shared, item = " ".join(words[:90]), " ".join(words[100:120])
    texts = [None, *(" ".join(rng.choice(words, 80)) + (shared if i < 2 else item if i == 2 else "") for i in range(6))]
    rows = [(i, t, "en", *(f"{c} {i}" for c in CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, given, str(tmp_path))
            assert kept.schema.names == docs.schema.names
            for row in kept.collect():
                assert [row[c] for c in CLASHING] == [f"{c} {row['doc_id']}" for c in CLASHING]
        packed = corpus_pipeline.pack_sequences(spark, given, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == given.count()
