import random
import re
from collections import Counter

import numpy as np
import pytest

from lotflow.llm import collocations as C


def plain_counts(rows):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang, ()] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    return counts


def plain_collocations(rows, least, top):
    counts, found = plain_counts(rows), {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least:
            cuts = [(1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            found[lang, p] = min(cuts)
    kept = {}
    for (lang, p), (score, k) in found.items():
        a = counts[lang, p]
        longer = [counts[lang, q] for m, q in found if m == lang and len(q) > len(p) and p in (q[:2], q[1:])]
        if not any(100 * n >= 50 * a for n in longer):
            row = (-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], counts[lang, ()])
            kept.setdefault(lang, []).append(row)
    return {(lang, i + 1, row[2].decode(), -row[1], *row[3:], -row[0])
            for lang, ranked in kept.items() for i, row in enumerate(sorted(ranked)[:top])}


def random_rows(seed, n=400):
    rng = random.Random(seed)
    words = ["a", "B", "É", "the", "of", "of the", "x y", "New York City", "🙂", "c-d", "\x1c"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ""]) for _ in range(rng.randrange(30))),
             rng.choice(["en", "fr", "", None])) for _ in range(n)]
    return rows + [(None, "en"), ("", "xx"), (" .,", None), ("one copy of this text " * 3, "en")] + [("one copy", "fr")] * 60


@pytest.mark.parametrize("block, group, top", [(1 << 24, 1 << 24, 2000), (300, 500, 7)])
def test_phrases_match_a_plain_count(spark, monkeypatch, block, group, top):
    monkeypatch.setattr(C, "BLOCK_BYTES", block)
    monkeypatch.setattr(C, "GROUP_BYTES", group)
    rows = random_rows(block) + [("of the end " * 5000, "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    found = [tuple(r) for r in C.collocations(docs, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(rows, 10, top)


def test_partitions_equal_to_a_pivot_hold_all_copies():
    rng = np.random.default_rng(1)
    keys, sizes = rng.integers(0, 6, (4, 3000)), rng.integers(1, 5, 3000)
    wanted = Counter()
    for key, size in zip(map(tuple, keys.T.tolist()), sizes.tolist()):
        wanted[key] += size
    for least in (1, 9, 10**6):
        at, totals = C.equal_partitions(keys, sizes, least)
        found = dict(zip(map(tuple, keys[:, at].T.tolist()), totals.tolist()))
        assert len(found) == len(at) and found == {k: n for k, n in wanted.items() if n >= least}


def test_an_empty_table_has_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
