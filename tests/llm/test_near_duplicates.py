"""SimHash groups against a brute-force comparison of all pairs."""

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from windlytics.llm.components import connected_components
from windlytics.llm.simhash import fingerprint, linked_stars, near_duplicate_groups


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(values, distance=4):
    """The smallest member that each value reaches."""
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and low[j] < low[i]:
                    low[i] = low[j]
                    changed = True
    return low


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n\t", "one", "A b", "a b c d", "É x\x0by Z w v u", "same same same same same same"):
        assert fingerprint(text) == plain_fingerprint((text or "").replace("\x0b", " "))


def test_fingerprint_counts_repeated_shingles_of_a_long_text():
    text = " ".join(f"w{i % 97}" for i in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**9 - 1), min_size=1, max_size=40, unique=True), st.integers(0, 2))
def test_stars_connect_what_links_connect(values, distance):
    found, roots = linked_stars(np.array(values, np.uint64), np.ones(len(values), bool), distance)
    low = list(range(len(values)))
    for a, b in zip(found.tolist(), roots.tolist(), strict=True):
        x, y = low[values.index(a)], low[values.index(b)]
        low = [min(x, y) if v in (x, y) else v for v in low]
    assert low == plain_groups(values, distance)


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "Solo", "solo"]
    for _ in range(60):  # near copies: a made-up base text with one word changed here and there
        base = rng.choice(words, 120).tolist()
        for _ in range(rng.integers(1, 6)):
            copy = list(base)
            copy[rng.integers(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, "solo", None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string, group string")).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for t in texts]
    low = plain_groups(prints)
    for row in got:
        i = 2 if row["doc_id"] is None else row["doc_id"]
        assert row["simhash"] % 2**64 == prints[i]
        assert row["component_id"] == low[i]
    assert len(set(low)) < len(prints) - 20


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 300)}
