import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from examlens.llm import pfor, token_files
from examlens.session import scratch_path


@given(st.lists(st.integers(0, 2**32 - 1), max_size=600), st.sampled_from([0, 50, 90, 100]), st.integers(0, 31))
@settings(max_examples=60, deadline=None)
def test_coding_round_trip(values, percentile, shift):
    values = np.array(values, np.uint64).astype(np.uint32) >> np.uint32(shift)
    assert pfor.decode(pfor.encode(values, percentile)).tolist() == values.tolist()


def test_few_large_values_become_exceptions():
    values = np.arange(2560, dtype=np.uint32) % 16
    values[::100] = 2**31
    assert len(pfor.encode(values)) < 2560


@pytest.fixture
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 200)
    texts = ["Don't STOP", None, "", "  a\u00a0b\u2003c\x1cd \x85", "<|endoftext|> <|ENDOFTEXT|>x", "e\u0301 \u0301x ΑΣ Σ", "İstanbul\r\n\x0b\x0c",
             "word " * 40_000, "12345 !?", "don't stop",
             "stop, stop! 12. \u0130. \u0958, caf\u00e9!! (a). x's. '. a.b, <|endoftext|>.", "\u0130x again",
             "H\u0331arf h\u0331arf", "J\u030c, STOP"]
    rows = [(31 * i % 17 - 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file, 1)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for doc, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == ids, text
        assert (got[doc].start, got[doc].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[doc].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tokenizer_file):
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file, 1)
    assert token_files.read_tokens(spark, path).count() == 0
