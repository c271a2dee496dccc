"""Packs tokenised documents into as few training sequences as it can.

Documents are cut into pieces only where they exceed a sequence.  The histogram
of piece lengths, at most one count per length, is all that the plan needs
(:mod:`lotflow.llm.configurations`).  The plan lists kinds of sequences, not
sequences, so its size does not grow with the corpus.  Each piece finds its
sequence from its rank among the pieces of its length.

A null text is empty and still holds the end id.  Repeated documents are packed
each time they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.configurations import Plan, plan_bins
from lotflow.llm.tokenizing import encoder, text_groups, tokenizer_file
from lotflow.session import stage

SEQUENCE_TOKENS = 4096
END_ID = 1

#: Pieces ranked together; equal lengths are spread over as many groups as this needs.
RANKED_TOGETHER = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``size`` ids: ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  Each document ends with ``end_id``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in text_groups(texts):
                ids, counts = encoder(tokenizer).encode(texts[part])
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                pieces = -(-counts // size)
                document = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(counts[document] - piece * size, size)
                data, ends = ids.astype("<u4").tobytes(), (np.cumsum(lengths) * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part].take(pa.array(document)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * size), pa.array(lengths),
                     pa.array([data[a:b] for a, b in zip([0, *ends[:-1]], ends)], pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _places(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places for pieces of one length: (length, rank) of the first, its sequence, the offset.

    The ranks of a run lie in sequences that follow each other.
    """
    taken: dict[int, int] = {}
    keys, sequences, offsets, sequence = [], [], [], 0
    for held, often in plan:
        offset = 0
        for length in held:
            rank = taken.get(length, 0)
            keys.append(length << 48 | rank)
            sequences.append(sequence)
            offsets.append(offset)
            taken[length] = rank + often
            offset += length
        sequence += often
    order = np.argsort(np.array(keys, np.int64))
    return tuple(np.array(x, np.int64)[order] for x in (keys, sequences, offsets))


def _placed(plan: Plan, length: Column, rank: Column) -> Column:
    keys, sequences, offsets = _places(plan)

    def find(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = lengths.to_numpy(zero_copy_only=False) << 48 | ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, wanted, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + wanted - keys[run]), pa.array(offsets[run])],
                                          names=["sequence_id", "offset"])

    return F.arrow_udf(find, "struct<sequence_id:bigint,offset:bigint>").asNondeterministic()(length, rank)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, their place there.

    Needs the columns ``doc_id, piece, length`` and keeps all others.  Pieces lie
    in a sequence one after another, without gaps.
    """
    names = pieces.columns
    # Ranks must not change between the steps below, so the pieces are written first.
    rows = stage(pieces.withColumn("_at", F.monotonically_increasing_id()), "pieces")
    histogram = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spread = 16 + sum(histogram.values()) // RANKED_TOGETHER
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_at"), F.lit(spread)))
    counts = rows.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = counts.select("length", "_part", (F.sum("n").over(Window.partitionBy("length").orderBy("_part"))
                                               - F.col("n")).alias("_before"))
    ranked = rows.select("_at", "length", "_part", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("_at")).alias("_rank")).join(before, ["length", "_part"])
    placed = ranked.select("_at", _placed(plan_bins(histogram, size), F.col("length"),
                                          F.col("_before") + F.col("_rank") - 1).alias("place"))
    return rows.join(placed, "_at").select(*names, "place.*")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in the packed sequences and a checksum of their ids."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
