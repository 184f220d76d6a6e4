"""Document statistics, monotonic trees and verdicts."""

import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from windlytics.llm.quality import SHARES, apply_quality_rules, document_quality, fit_trees, text_statistics, with_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(hit)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é#|\n\t\r\x0b\x1c ", max_size=120))
def test_counts_equal_plain_ones(text):
    assert text_statistics(text)[0] == plain(text)


def test_long_and_null_texts():
    assert text_statistics(None)[0] == [0] * 5
    long = "one two three four five six " * 20_000
    assert text_statistics(long)[0] == [120_000, 440_000, 0, 0, 120_000]


def test_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    good = (rows[:, 1] > 0.5) ^ (rng.random(3000) < 0.1) ^ (np.abs(rows[:, 0] - 0.5) < 0.1)  # not monotonic in column 0
    model = fit_trees(rows, good.astype(float), [-1, 1, 0])
    assert ((model.score(rows) > 0.5) == (rows[:, 1] > 0.5)).mean() > 0.85
    for column, sign in ((0, -1), (1, 1)):
        line = np.repeat(rows[:50, None], 40, axis=1)
        line[:, :, column] = np.linspace(-0.1, 1.1, 40)
        scores = model.score(line.reshape(-1, 3)).reshape(50, 40)
        assert (sign * np.diff(scores, axis=1) >= -1e-12).all()


def test_verdicts_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b"), (3, " ".join(map(str, range(50)))), (4, "x " * 50)],
                                 "kept bigint, text string")
    got = {r["text"]: r["kept"] for r in apply_quality_rules(with_statistics(docs), None).collect()}
    assert list(got.values()) == [False, False, True, False]
    assert apply_quality_rules(with_statistics(docs.limit(0)), None).count() == 0


def test_agrees_with_labels(spark, medium_tables):
    labels = spark.read.parquet(os.path.join(medium_tables, "labels.parquet")).where("quality is not null")
    both = document_quality(spark, medium_tables).join(labels, "doc_id").where("not base_failed")
    right, kept_good, good = both.agg(F.avg(F.expr("double(kept = (quality = 1))")), F.sum(F.expr("int(kept and quality = 1)")),
                                      F.sum("quality")).first()
    assert right > 0.97 and kept_good >= 0.99 * good
    assert len(SHARES) == 9
