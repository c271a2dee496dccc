import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotflow.llm import simple8b, token_files, tokenizing

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made-up texts with odd spacing, scripts and special-token strings.
ODD = ["", " ", "a", "  two  spaces \n\n  b", "tabs\t\tand  nbsp  x", "it's we'll I'M ΣΑΣ İstanbul café",
       "x<|endoftext|>y <|endoftext|> z", "日本語 テキスト 🙂🙂 ok", "end \n", "\r\n a\x1cb \x1c c", "word " * 3000, "A" * 5000]


@pytest.mark.parametrize("name", FILES)
def test_encoder_gives_the_tokenizers_ids(name, sf_small, spark, monkeypatch):
    texts = ODD + [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    plain = Tokenizer.from_str(tokenizing.tokenizer_file(name))
    encoder = tokenizing.TextEncoder(tokenizing.tokenizer_file(name))
    monkeypatch.setattr(tokenizing, "MAX_WORDS", 5000)
    for start in range(0, len(texts), 37):
        part = texts[start:start + 37]
        ids, counts = encoder.encode(part)
        for text, mine in zip(part, np.split(ids, np.cumsum(counts)[:-1])):
            assert mine.tolist() == plain.encode(text, add_special_tokens=False).ids, text[:80]


ENCODERS = [tokenizing.TextEncoder(tokenizing.tokenizer_file(name)) for name in FILES]


@settings(deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\xa0\u2003ab'sÉé1!?\u0301<|", max_size=40), max_size=6))
def test_encoder_on_any_text(texts):
    for encoder in ENCODERS:
        ids, counts = encoder.encode(texts)
        assert ids.tolist() == [i for t in texts for i in encoder.tokenizer.encode(t, add_special_tokens=False).ids]
        assert len(counts) == len(texts)


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=90)
                .map(lambda x: x * 40), max_size=4))
def test_packing_round_trip(documents):
    ids = np.array([i for d in documents for i in d], np.uint64)
    lengths = np.array([len(d) for d in documents], np.int64)
    words, firsts, escapes, blocks = simple8b.encode(ids, lengths)
    assert simple8b.decode(words, escapes).tolist() == ids.tolist()
    ends, at = [*firsts[1:], len(words)], 0
    for d, n in zip(documents, blocks):
        for k in range(n):  # each block on its own
            assert simple8b.decode(words[firsts[at]:ends[at]], escapes).tolist() == d[k * simple8b.BLOCK:][:simple8b.BLOCK]
            at += 1


def test_small_ids_share_words():
    words, *_ = simple8b.encode(np.ones(600, int), np.array([600]))
    assert len(words) == 10


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(7, "seven", 1), (2, "two words", 2), (None, "no id", 3), (3, None, 4), (2, "a", 5), (2, "a", 5), (1, "x " * 9000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    token_files.write_tokens(docs, str(tmp_path / "t"), tokenizing.tokenizer_file(FILES[0]))
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizing.tokenizer_file(FILES[0]))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
