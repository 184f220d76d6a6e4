"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from windlytics.llm import phrases
from windlytics.llm.phrases import find_collocations


def _plain(rows, top, longest=3, least=10):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in found.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def _rows():
    rng = random.Random(1)
    words = ["Über", "the", "THE", "New", "york", "a|b", "\0", "ça va", "city", "of", "x" * 300]
    rows = [(None, "en"), ("", None), (" \t ", "de"), ("...", "fr"), ("only once here", "it")]
    for i in range(300):
        some = rng.choices(words, weights=[1, 9, 2, 4, 4, 1, 1, 1, 3, 5, 1], k=rng.randint(1, 60))
        rows.append(("".join(w + rng.choice([" "] * 12 + ["\t", ". ", ",", "\r\n", "  "]) for w in some), rng.choice(["en", "en", None, "de"])))
    return rows + [("in the middle of nowhere", "en")] * 40


def test_equal_to_plain_counts(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, phrase int").repartition(5)
    want = _plain(rows, 50)
    assert len(want) > 100
    assert sorted(map(tuple, find_collocations(docs, top=50).collect())) == want
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 200)  # many blocks, whose shards reach the threshold at different times
    assert sorted(map(tuple, find_collocations(docs, top=50, shards=3).collect())) == want


def test_a_block_is_counted_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_PLACES", 1000)
    numbers = np.random.default_rng(0).integers(1, 31, 20_000).astype(np.int32)
    words, every = [b"%d" % i for i in range(1, 31)], np.full(phrases.BITS // 8, 255, np.uint8)
    got, most = Counter(), 0
    for length, some, counts in phrases._count_block("en", words, numbers, [2, 3], {1: every, 2: every}, {1: every, 2: every}):
        part = {(length, p): n for p, n in zip(some.to_pylist(), counts.tolist(), strict=True)}
        assert not part.keys() & got.keys()
        got.update(part)
        most = max(most, sum(part.values()))
    spelled = [str(n) for n in numbers]
    assert got == Counter((k, " ".join(spelled[i:i + k])) for k in (2, 3) for i in range(len(spelled) - k + 1))
    assert most < 3000


def test_no_texts(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert find_collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
