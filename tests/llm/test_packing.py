import math
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from lotflow.llm import configurations, packing, tokenizing


def test_plans_hold_everything_in_few_bins():
    rng = random.Random(3)
    cases = [{5: 3}, {100: 7}, {60: 10**9, 40: 10**9 + 1}, {34: 3, 33: 6, 50: 1},
             Counter(rng.randint(1, 100) for _ in range(3000)), Counter(min(100, int(rng.lognormvariate(3, 1)) + 1) for _ in range(500))]
    for histogram in cases:
        plan, held = configurations.plan_bins(dict(histogram), 100), Counter()
        for lengths, often in plan:
            assert sum(lengths) <= 100 and often > 0
            for length in lengths:
                held[length] += often
        assert held == histogram
        large = sum(n for length, n in histogram.items() if 2 * length > 100)
        least = max(large, math.ceil(sum(k * n for k, n in histogram.items()) / 100))
        assert sum(n for _, n in plan) <= 1.01 * least + 1
    two_by_two = configurations.plan_bins({60: 10**9, 41: 10**9}, 100)  # 60 and 41 don't fit together
    assert sum(n for _, n in two_by_two) == 10**9 + 10**9 // 2
    assert configurations.plan_bins({}, 100) == []


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(4)
    texts = [None, "", "one", *[" ".join(rng.choices(["red", "green", "sesquipedalian"], k=rng.randint(1, 90))) for _ in range(80)]]
    rows = [(i % 70 if i else None, t, 1, "x") for i, t in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, place string")
    name = "word_bpe_49k.json"
    plain = Tokenizer.from_str(tokenizing.tokenizer_file(name))
    found = packing.pack(packing.token_pieces(docs, tokenizing.tokenizer_file(name), 64), 64).collect()
    wanted = Counter()
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.update((doc_id, k // 64, k, tuple(ids[k:k + 64])) for k in range(0, len(ids), 64))
    assert wanted == Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found)
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizing.tokenizer_file(name))).count() == 0
