import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotflow.llm import token_alignment as T
from lotflow.llm.tokenizing import tokenizer_file

TEXTS = ["The unbelievable straightforwardness of aligning tokenizers.", "Été à la plage, 🙂🙂 naïve\n\n\tcafé  ", " two  spaces",
         "<|endoftext|> <s> <0x41> are plain text", "▁ is not given back", "", None, "日本語のテキスト", "x", "aaaaaaaaaaa " * 3000,
         "The unbelievable straightforwardness of aligning tokenizers."]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def spans(tokens):
    """Ids with the places of their bytes."""
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def plain_alignment(texts, files):
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    alphabet, rows = T.byte_alphabet(), []
    for text in texts:
        ids_a = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        ids_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        given = (" " + (text or "")).encode()
        if not text or any(b"".join(d for _, d in ids) != given for ids in (ids_a, ids_b)):
            rows.append(([], [], [], []))
            continue
        ids_a, ids_b = list(spans(ids_a)), list(spans(ids_b))
        cuts = sorted({e for *_, e in ids_a} & {e for *_, e in ids_b})
        groups = [";".join("|".join(",".join(str(i) for i, _, e in ids if low < e <= high) for ids in (ids_a, ids_b))
                           for low, high in zip([0, *cuts], cuts))]
        links, first = [], 0
        for i, s, e in ids_a:
            while ids_b[first][2] <= s:
                first += 1
            k = first
            while k < len(ids_b) and ids_b[k][1] < e:
                links.append((i, ids_b[k][0]))
                k += 1
        rows.append((ids_a, ids_b, [len(cuts), groups[0]], links))
    counts = Counter(link for *_, links in rows for link in links)
    best = Counter()
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    return [(len(x), len(y), g[0] if g else 0, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(g[1].encode()).hexdigest() if g else "") for x, y, g, links in rows]


@pytest.mark.parametrize("block", [30, 4_000_000])
def test_alignment_matches_a_plain_one(spark, files, monkeypatch, block):
    monkeypatch.setattr(T, "BLOCK_CHARS", block)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(2)
    rows = sorted(tuple(r) for r in T.align_tokens(docs, *files).collect())
    assert [r[1:] for r in rows] == plain_alignment(TEXTS, files) and [r[0] for r in rows] == list(range(len(TEXTS)))
    assert rows[3][1] and not rows[4][1]


def test_missing_and_repeated_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "same text"), (7, "same text"), (7, "same text"), (8, None)], "doc_id long, text string")
    found = T.align_tokens(docs, *files).collect()
    assert sorted(str(r.doc_id) for r in found) == ["7", "7", "8", "None"]
    assert {r.count_sum for r in found} == {0, 3 * found[0].n_links or found[1].count_sum}
    assert T.align_tokens(docs.where("false"), *files).count() == 0
