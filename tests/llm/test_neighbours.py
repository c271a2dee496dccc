import numpy as np

from lotflow.llm import neighbours


def brute(rows, queries, k):
    found = {}
    for q, v in queries:
        near = sorted((float(np.sqrt(((np.array(v) - np.array(w)) ** 2).sum())), i) for i, w in rows if i != q and len(w) == len(v))
        found[q] = near[:k]
    return found


def test_recall_in_clusters_shards_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16)) * 4
    points = np.round(centres[rng.integers(0, 30, 2500)] + rng.normal(size=(2500, 16)), 3)
    points[::3] = points[0]  # a third of all rows are copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0]), (9006, [1.0, 2.5])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = frame.where("vec_id % 50 = 0 or vec_id > 9000").withColumnRenamed("vec_id", "query_id")
    found = neighbours.nearest(neighbours.build_index(frame, 10), asked, 10).orderBy("query_id", "rank").collect()
    wanted = brute(rows + odd[4:], [r for r in rows if r[0] % 50 == 0] + odd[4:], 10)
    assert {r.query_id for r in found} == set(wanted)
    hits = 0
    for r in found:
        assert abs(r.score - np.sqrt(((np.array(dict(rows + odd)[r.query_id]) - np.array(dict(rows + odd)[r.vec_id])) ** 2).sum())) < 1e-9
        hits += (r.vec_id in {i for _, i in wanted[r.query_id]})
    assert hits >= 0.95 * sum(map(len, wanted.values()))
    assert [(r.vec_id, r.rank) for r in found if r.query_id == 0] == [(3 * i, i) for i in range(1, 11)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(neighbours.build_index(none, 10), none.withColumnRenamed("vec_id", "query_id"), 10).count() == 0
