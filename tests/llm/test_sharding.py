from collections import Counter

import pytest

from lotflow.llm import sharding


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(bad, 1009)
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_documents_keep_their_shard(spark):
    rows = [(i % 900, f"text {i}", "old") for i in range(1000)] + [(None, f"none {i}", "old") for i in range(300)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.assign_shards(docs, ["a", "b", "c"], 1009).collect()
    assert len(found) == len(rows)
    assert len({(r.doc_id, r.shard) for r in found if r.doc_id is not None}) == 900
    assert min(Counter(r.shard for r in found if r.doc_id is None).values()) > 60
