"""Tokenised pieces and their packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from windlytics.llm.packing import best_fit, local_search, pack_documents, tokenised_pieces
from windlytics.llm.tokens import WordIds, text_ids

# Made-up texts with white space, marks and letters in unusual places.
ODD = ["", " ", "a  b", "a   b", "a \n b", "a\n\nb\n", "it's. isn't, 12.5 x!!?\n", "a  ", " \té. Ok;\n\n\nx", "x\ty \t z", "¿Qué?  ",
       "<|endoftext|> a", "end  <|endoftext|> a<|ENDOFTEXT|>.", "<|startoftext|>", "Á b ́c", "A.\nB, c's 'S", "日本 語。 x", "Straße ÀÉ İ ŉ ǅ", "nul\0 byte", "fine,. .,", "  a b"]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def whole(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_encoding_at_once(tokenizer):
    for text in [*ODD, " ".join(ODD), "\n".join(ODD)]:
        assert np.frombuffer(text_ids(text, tokenizer), "<u4").tolist() == whole(tokenizer, text), text


def test_held_words_outlast_a_full_table(tokenizer, monkeypatch):
    monkeypatch.setattr(WordIds, "MAX_WORDS", 4)
    words, merged = WordIds(tokenizer), []
    merge = words.merge
    monkeypatch.setattr(words, "merge", lambda word: merged.append(word) or merge(word))
    for piece in [" often", " Straße", " one", " two", " three", " often", " four", " five", " often", " Straße***"]:
        assert np.frombuffer(words[piece], "<u4").tolist() == whole(tokenizer, piece)
    assert sum("often" in word for word in merged) == 1


def test_every_piece_has_its_place(spark, tokenizer):
    texts = [*ODD, None, "word " * 5000, "many more words " * 4096] + [f"number {i} " * (i % 300) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pack_documents(docs, tokenizer, 2048).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*whole(tokenizer, text), 0], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert sum(r["length"] for r in pieces) == len(ids) and (len(pieces) == 1) == (len(ids) <= 2048)
        assert all(r["length"] == 2048 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 2048) + 2


def test_no_documents_and_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
    row = tokenised_pieces(docs, tokenizer, with_ids=True).first()
    assert zlib.crc32(row["ids"]) == row["ids_crc32"]


def test_local_search_empties_bins():
    lengths = [7, 1, 6, 2, 3]
    bins = local_search([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(5))


def test_exchanges_among_all_bins():
    lengths = [15, 19, 35, 37, 44, 45, 49, 51]
    assert len(best_fit(lengths, 100)) == 4 and len(local_search(best_fit(lengths, 100), lengths, 100)) == 3
    lengths = np.random.default_rng(1).integers(26, 50, 400).tolist()
    bins = best_fit(lengths, 100)
    after = local_search(bins, lengths, 100)
    assert len(after) <= len(bins) - 4 and sorted(i for b in after for i in b) == list(range(400))
    assert all(sum(lengths[i] for i in b) <= 100 for b in after)


def test_search_never_adds_bins():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = rng.integers(1, 100, 60).tolist()
        bins = best_fit(lengths, 100)
        after = local_search([list(b) for b in bins], lengths, 100)
        assert len(after) <= len(bins) and sorted(i for b in after for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in after)
