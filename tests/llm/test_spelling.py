"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from windlytics.llm.spelling import group_spellings


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _plain(texts, min_count=3):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= min_count}
    forms, rows = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[w] = (n, len(near))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return sorted((w, forms[w] or "", root(w), n, near, words[forms[w]] if forms[w] else None) for w, (n, near) in rows.items())


def test_equal_to_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "...", "x" * 5, "aaaaa aaaaaa aaaaaaa " * 9, "Étés÷× œuvre naïve NAÏVE naïve", "word中words"]
    for _ in range(60):
        # Made-up words of few letters, so that many lie one edit apart.
        words = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(12)]
        texts.append(" ".join(rng.choices(words, k=60)))
        texts.append(" ".join(w[:i] + rng.choice(["", "b", "é", w[i:i + 1] + "a"]) + w[i + 1:] for w in words for i in [rng.randint(0, 7)] * 3))
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts * 2)], "text string, word int, n int")
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_spellings(docs).collect())
    want = _plain(texts * 2)
    assert got == want
    assert len(want) > 500 and any(root not in (form, word) for word, form, root, *_ in want)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
