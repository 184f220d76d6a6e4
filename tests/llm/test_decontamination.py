"""Benchmark passages against a plain search for every window."""

import re

import numpy as np

from windlytics.llm import decontamination
from windlytics.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            part = item[i:i + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found |= {str(name)} if name is not None else set()
    return len(doc), hit, sorted(found)


def made_up_rows(rng):
    vocabulary = [f"W{i}" for i in range(30)] + ["é", "ß-x", "don't"]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, say(int(rng.integers(0, 40)))) for i in range(25)] + [(30, None), (None, say(12)), (7, "solo unique"), (31, "W1 W1 W1")]
    texts = [None, "", "...", "solo, UNIQUE!", "W1 " * 60, "unseen words only here"]
    for _, item in items[:27]:
        body = (item or "").split()
        texts.append(f"{say(8)}\n{' '.join(body[3:17])}. {say(5)}; {' '.join(body)} new {' '.join(body[:9])}")
    return items, texts + [texts[8]] * 3


def check(spark, items, texts):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "spans bigint, text string").withColumnRenamed("spans", "doc_id")
    found = find_contamination(docs, benchmark)
    rows = sorted(found.collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, names = plain(r["text"], items)
        assert r["n_words"] == n and r["items"] == names
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == hit
    for before, after in zip(rows, sorted(remove_contamination(found).collect(), key=lambda r: r["doc_id"]), strict=True):
        kept = [w for i, w in enumerate(words(before["text"])) if not any(s["start"] <= i < s["end"] for s in before["spans"])]
        assert before["spans"] or after["text"] == before["text"]
        assert "".join(words(after["text"])) == "".join(kept)


def test_equals_plain_search(spark):
    check(spark, *made_up_rows(np.random.default_rng(2)))


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    items, texts = made_up_rows(np.random.default_rng(5))
    check(spark, items, texts)
    tables = [spark.createDataFrame(rows, "id bigint, text string") for rows in (list(enumerate(texts)), items)]
    plan = find_contamination(tables[0], tables[1].withColumnRenamed("id", "item_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # the other blocks are done by then


def test_empty_tables(spark):
    check(spark, [(1, "a b")][:0], ["a b", None])
    check(spark, [(1, "a b")], ["x"][:0])
