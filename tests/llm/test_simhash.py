import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lotflow.llm import simhash
from lotflow.llm.components import components


def brute_components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tSAT on\nthe mat É the cat"
    words = ["the", "cat", "sat", "on", "the", "mat", "É", "the", "cat"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == bits
    assert simhash.fingerprint("one Two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_every_pair_within_two_bits_shares_a_bucket():
    rng = np.random.default_rng(1)
    patterns = simhash.error_patterns()
    words = rng.integers(-2**63, 2**63 - 1, 40)
    for errors in [(), *((i,) for i in range(64)), *itertools.combinations(range(64), 2)]:
        flip = np.array([sum(1 << e for e in errors)], np.uint64).view(np.int64)[0]
        filed = simhash.bucket_keys(words, patterns)[:, :, 0]
        looked = simhash.bucket_keys(words ^ flip, patterns)
        assert (looked == filed[:, :, None]).any(axis=(1, 2)).all(), errors


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    rng = random.Random(2)
    fps = {rng.getrandbits(64) - 2**63 for _ in range(40)}
    for fp in list(fps)[:12]:  # chains and crowds around some fingerprints
        for _ in range(25):
            fp ^= (1 << rng.randrange(62)) | (1 << rng.randrange(62))
            fps.add(fp)
    fps = sorted(fps)
    near = [(a, b) for a, b in itertools.combinations(fps, 2) if bin((a ^ b) % 2**64).count("1") <= 2]
    wanted = brute_components(fps, near)
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    for paired in (0, 2, 1000):
        monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
        found = {f: f for f in fps} | {r[0]: r[1] for r in simhash.near_duplicate_groups(frame).collect()}
        assert found == wanted


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (3, 2), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_documents_with_nulls_repeats_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(6000))
    rows = [(5, text, 1), (3, text + " more", 2), (3, text + " more", 2), (9, None, 3), (8, "", 4), (None, "alone here", 5),
            (None, "alone here", 5), (1, "something else entirely", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.fingerprinted(docs.drop("fp")).collect())
    assert found == [(-1, -1), (-1, -1), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 3, 8]
    assert simhash.keep_first_of_groups(docs.where(F.lit(False))).count() == 0
