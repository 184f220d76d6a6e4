"""Removal of repeated passages against a count of every window."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from windlytics.llm import repeated_text
from windlytics.llm.repeated_text import anchor_blocks, remove_repeated_text, suffix_classes


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if d else 0
        out.append((bytes(b for b, g in zip(d, gone, strict=False) if not g), runs))
    return out


def made_up_texts(rng):
    words = [f"wört{i}" if i % 9 == 0 else f"w{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choice(words, n))
    passage, long = say(90), say(700)
    texts = [None, "", "short", "ab" * 700, "x" * 500, "x" * 399, long, long, long + " end", say(300)]
    texts += [say(int(rng.integers(0, 60))) + " " + passage + " " + say(int(rng.integers(0, 60))) for _ in range(40)]
    for cut in range(0, 120, 7):  # near copies that part at different places
        texts.append(long[cut:2000 + 3 * cut] + say(5) + long[2500:3100 - cut])
    texts += [say(40) + passage[:399], say(40) + passage[:400], say(40) + passage[-401:]]
    return texts


def check(spark, texts, length=400):
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "only " * 90 + "null id", 5)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, spans int").repartition(3)
    got = remove_repeated_text(frame, length).select("doc_id", "kept", "n_spans", "n_removed", "n_bytes").collect()
    want = plain([r[1] for r in rows], length)
    assert len(got) == len(rows)
    for r in got:
        kept, runs = want[-1 if r["doc_id"] is None else r["doc_id"]]
        assert (bytes(r["kept"]), r["n_spans"]) == (kept, runs), r["doc_id"]
        assert r["n_bytes"] - r["n_removed"] == len(kept)


def test_equals_a_count_of_all_windows(spark):
    check(spark, made_up_texts(np.random.default_rng(3)))


def test_equal_windows_in_different_buckets(spark, monkeypatch):
    """Tiny groups split every anchor, so results come from comparing across."""
    rng = np.random.default_rng(4)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(rng))], "doc_id bigint, text string")
    whole = {r[0]: bytes(r[1]) for r in remove_repeated_text(frame).select("doc_id", "kept").collect()}
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 1)
    monkeypatch.setattr(repeated_text, "GROUP_BLOCKS", 2)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        split = {r[0]: bytes(r[1]) for r in remove_repeated_text(frame).select("doc_id", "kept").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert split == whole


def test_rows_repeated_in_full_are_copies(spark):
    text = " ".join(map(str, range(200)))
    frame = spark.createDataFrame([(1, text), (1, text), (2, "other " + text[:300])], "doc_id bigint, text string")
    got = sorted(remove_repeated_text(frame).select("doc_id", F.length("kept")).collect())
    assert got == [(1, 0), (1, 0), (2, 306)]
    assert remove_repeated_text(frame.limit(0)).count() == 0


def test_blocks_cover_all_windows_across_segments(monkeypatch):
    data = bytes(np.random.default_rng(0).integers(97, 105, 5000, dtype=np.uint8))
    whole = anchor_blocks(data, 400)
    monkeypatch.setattr(repeated_text, "SEGMENT", 900)
    for blocks in (whole, anchor_blocks(data, 400)):
        assert [s + n for s, n, _ in blocks] == [s for s, _, _ in blocks[1:]] + [len(data) - 399]
        assert all(s + n - 1 <= a <= s + 300 for s, n, a in blocks)


def test_suffix_classes_equal_their_strings(monkeypatch):
    monkeypatch.setattr(repeated_text, "SMALL", 8)
    text = np.random.default_rng(1).integers(0, 2, 3000, dtype=np.uint8)
    text[1000:1500] = text[:500]
    starts = np.arange(text.size - 20)
    classes = suffix_classes(text, starts, 20)
    strings = [text[i:i + 20].tobytes() for i in starts]
    assert len(set(zip(strings, classes.tolist(), strict=True))) == len(set(strings)) == len(set(classes.tolist()))


def test_passages_just_below_and_above_the_length(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrst"), 5)) for _ in range(9000)]
    say = lambda n: " ".join(rng.choice(words, n))
    # Made-up passages of over 50 words: with a mark on either side, 399 bytes are too short and 400 are cut.
    passages = {size: say(80)[:size] for size in (310, 397, 398, 400, 470)}
    texts = []
    for size, passage in passages.items():
        for end in "xy":
            texts.append(f"{say(40)} {end}|{passage}|{end} {say(40)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["n_removed"] for r in remove_repeated_text(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [0, 0, 0, 0, 400, 400, 402, 402, 472, 472]
