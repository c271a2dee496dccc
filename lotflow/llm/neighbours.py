"""Nearest neighbours by Euclidean distance, through small-world graphs.

Vectors are dealt to shards of bounded size by a hash.  Each shard holds a hierarchy
of small-world graphs over its vectors: every level keeps about one in ``THINNING``
of the vectors below it, and every vector links to near ones among those added
before it and to some added later, so early vectors keep long links.  The links are
flat arrays, one row per vector.  A search walks down the levels of every shard, and
the shards' results are merged.

Equal vectors are one node, which stands for all of their ids.  Vectors that are null,
zero, or hold null or non-finite components take no part; vectors only meet others of
their own dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.session import stage

SHARD_VECTORS = 8192
LINKS = 24
THINNING = 16
#: Nodes that a search keeps in sight on the lowest level, at least.
SIGHT = 96
#: Queries searched together.
QUERY_BLOCK = 512


@dataclass
class Graph:
    vectors: np.ndarray
    members: list[np.ndarray]  # nodes of each level, lowest first
    links: list[np.ndarray]    # per level a row per member: places within the level, -1 after the last


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def _level(vectors: np.ndarray, links: int) -> np.ndarray:
    """Links among the vectors of one level, which are added in their order."""
    n = len(vectors)
    out = np.full((n, 2 * links), -1, np.int32)
    ends, starts, lengths = [], [], []
    for a in range(0, n, 1024):
        b = min(a + 1024, n)
        d = _distances(vectors[a:b], vectors[:b])
        d[np.arange(b) >= np.arange(a, b)[:, None]] = np.inf  # only vectors added before
        k = min(2 * links, b)
        near = np.argpartition(d, k - 1, axis=1)[:, :k]
        length = np.take_along_axis(d, near, axis=1)
        order = np.argsort(length, axis=1)
        near, length = np.take_along_axis(near, order, axis=1), np.take_along_axis(length, order, axis=1)
        kept = np.zeros(near.shape, bool)
        for j in range(k):  # skip a vector that is nearer to a linked one than to the new one
            between = ((vectors[near[:, :j]] - vectors[near[:, j]][:, None]) ** 2).sum(-1)
            covered = ((between < length[:, j:j + 1]) & kept[:, :j]).any(axis=1)
            kept[:, j] = np.isfinite(length[:, j]) & (~covered | (j < links // 3)) & (kept.sum(axis=1) < links)
        row, place = np.nonzero(kept)
        starts.append(row + a)
        ends.append(near[row, place])
        lengths.append(length[row, place])
    s, e, d = (np.concatenate(x) for x in (starts, ends, lengths))
    s, e, d = np.concatenate([s, e]), np.concatenate([e, s]), np.concatenate([d, d])
    order = np.lexsort((d, s))
    s, e = s[order], e[order]
    nth = np.arange(len(s)) - np.searchsorted(s, s)
    fits = nth < 2 * links
    out[s[fits], nth[fits]] = e[fits]
    return out


def build_graph(vectors: np.ndarray, links: int = LINKS) -> Graph:
    members = [np.arange(len(vectors))]
    while len(members[-1]) > 4 * THINNING:
        members.append(members[-1][::THINNING])
    return Graph(vectors, members, [_level(vectors[m].astype(np.float32), links) for m in members])


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, sight: int) -> np.ndarray:
    """The nearest places found for each query, nearest first; all queries take a step at a time."""
    q, n = len(queries), len(vectors)
    sight = min(sight, n)
    seen, rows = np.zeros((q, n + 1), bool), np.arange(q)[:, None]
    seen[:, n] = True

    def measured(places: np.ndarray) -> np.ndarray:
        d = ((vectors[np.minimum(places, n - 1)] - queries[:, None]) ** 2).sum(-1)
        return np.where(places < n, d, np.inf)

    places = np.full((q, sight), n)
    places[:, :min(sight, entries.shape[1])] = entries[:, :sight]
    seen[rows, places] = True
    far, done = measured(places), places == n
    while not done.all():
        nxt = np.where(done, np.inf, far).argmin(axis=1)[:, None]
        active = ~done.all(axis=1)
        done[rows, nxt] = True
        new = np.where(active[:, None], links[np.minimum(places[rows, nxt][:, 0], n - 1)], -1)
        new = np.where(new < 0, n, new)
        new = np.where(seen[rows, new], n, new)
        seen[rows, new] = True
        both, length = np.concatenate([places, new], axis=1), np.concatenate([far, measured(new)], axis=1)
        over = np.concatenate([done, new == n], axis=1)
        best = np.argpartition(length, sight - 1, axis=1)[:, :sight]
        places, far, done = both[rows, best], length[rows, best], over[rows, best]
    order = np.argsort(far, axis=1)
    return places[rows, order]


def search_graph(graph: Graph, queries: np.ndarray, sight: int = SIGHT) -> np.ndarray:
    """Nodes near each query, nearest first; ``len(graph.vectors)`` fills rows that hold fewer."""
    queries = queries.astype(np.float32)
    entries = np.broadcast_to(np.arange(len(graph.members[-1])), (len(queries), len(graph.members[-1])))
    for level in range(len(graph.members) - 1, -1, -1):
        members = graph.members[level]
        found = _walk(graph.vectors[members].astype(np.float32), graph.links[level], queries, entries,
                      sight if level == 0 else sight // 3)
        if level:
            entries = np.where(found < len(members), found, 0) * THINNING
    return found


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(rows: DataFrame, keys: list[str], columns: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*columns.split()))).alias("rows"))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Shards of different vectors with their graphs: ``dim, shard, shards, ids, graph``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Of equal vectors the ``k + 1`` smallest
    ids are kept, which is all that the ``k`` nearest to any query can hold.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.select("vec_id", F.transform("v", lambda x: x + 0.0).alias("v"))
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = stage(rows.withColumn("nth", first).where(F.col("nth") <= k + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    sizes = nodes.groupBy(F.size("v").alias("dim")).agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    dealt = nodes.withColumn("dim", F.size("v")).join(F.broadcast(sizes), "dim").withColumn("h", F.xxhash64("v"))
    shards = _packed(dealt.withColumn("shard", F.pmod("h", "shards")), ["dim", "shard", "shards"], "h v ids")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held = batch["rows"][i].values
                v = held.field("v").flatten().to_numpy().reshape(len(held), -1)
                graph = build_graph(v)
                flat = [links.astype("<i4").tobytes() for links in graph.links]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][i:i + 1] for c in ("dim", "shard", "shards")), pa.array([held.field("ids").to_pylist()]),
                     pa.array([v.astype("<f8").tobytes()], pa.binary()), pa.array([flat], pa.list_(pa.binary()))],
                    names=["dim", "shard", "shards", "ids", "vectors", "links"])

    return stage(shards.mapInArrow(
        build, "dim int, shard bigint, shards bigint, ids array<array<bigint>>, vectors binary, links array<binary>"), "graphs")


def nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query, itself excepted.

    ``queries`` has ``query_id`` and ``embedding``.  Every block of queries goes to every
    shard of its dimension.
    """
    asked = queries.where(usable(F.col("embedding"))).select(
        "query_id", F.col("embedding").cast("array<double>").alias("v"), F.size("embedding").alias("dim"))
    number = F.ceil(F.lit(asked.count() / QUERY_BLOCK))
    blocks = _packed(asked.withColumn("block", F.pmod(F.xxhash64("query_id"), number)), ["dim", "block"], "query_id v")
    shards = index.select("dim", "shards").distinct()
    sent = blocks.join(shards, "dim").select("dim", "rows", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held, ids = batch["rows"][i].values, batch["ids"][i].as_py()
                q = held.field("v").flatten().to_numpy().reshape(len(held), -1)
                v = np.frombuffer(batch["vectors"][i].as_py(), "<f8").reshape(len(ids), -1)
                members = [np.arange(len(v))[::THINNING ** n] for n in range(len(batch["links"][i]))]
                links = [np.frombuffer(x, "<i4").reshape(len(m), -1) for x, m in zip(batch["links"][i].as_py(), members)]
                found = search_graph(Graph(v, members, links), q)[:, :2 * k + 2]
                row, place = np.nonzero(found < len(v))
                node = found[row, place]
                score = np.sqrt(((v[node] - q[row]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [held.field("query_id").take(pa.array(row)), pa.array([ids[n] for n in node.tolist()], pa.list_(pa.int64())),
                     pa.array(score)], names=["query_id", "ids", "score"])

    met = sent.join(index.drop("shards"), ["dim", "shard"]).select("rows", "ids", "vectors", "links")
    found = met.mapInArrow(search, "query_id bigint, ids array<bigint>, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    queries = vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return nearest(build_index(vectors, 10), queries, 10)
