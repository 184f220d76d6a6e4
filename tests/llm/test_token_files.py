"""Token files: exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from windlytics.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from windlytics.session import new_work_path


def test_blocks_come_back():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 65536, 4096), np.zeros(4096), np.full(10, 65535), np.empty(0), np.tile(rng.integers(0, 49408, 50), 60),
              rng.zipf(1.3, 4000) % 49408, np.arange(4096) % 3, np.array([7])]
    blocks = [b.astype(np.uint32) for b in blocks]
    data = encode_blocks(blocks)
    for a, b in zip(blocks, decode_blocks(data, [b.size for b in blocks]), strict=True):
        assert (a == b).all()
    assert len(data[4]) < 500 and len(data[0]) < 2.3 * 4096
    assert encode_blocks([blocks[4]]) == [data[4]]  # a block doesn't depend on those beside it


@pytest.mark.parametrize("repeats", [1, 3])
def test_documents_come_back(spark, repeats):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "One two, three.", "long words again " * 4000] + [f"text number {i} " * (i % 40) for i in range(300)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] * repeats
    files = new_work_path(spark, "test-token-files")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), files, path)
    got = sorted(read_token_files(spark, files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows)
    tokenizer, at, by = Tokenizer.from_file(path), 0, dict(rows)
    for r in got:
        ids = np.array([*tokenizer.encode(by[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, ids.size, zlib.crc32(ids.tobytes()))
        at += ids.size
    assert read_token_files(spark, files, with_ids=True).selectExpr("sum(size(ids))").first()[0] == at


def test_no_documents(spark):
    files = new_work_path(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), files,
                      os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json"))
    assert read_token_files(spark, files).count() == 0


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError, match="65,536"):
        encode_blocks([np.array([1, 2], np.uint32), np.array([70000], np.uint32)])
