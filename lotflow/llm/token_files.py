"""Tokenised documents in compact files, in ascending document order.

A folder holds Parquet files with one row per document: its ids packed by
:mod:`lotflow.llm.simple8b` as little-endian 64-bit words, the first word of
each block, and its place in the file's own run of ids.  Spark writes and reads
them, so any store that Spark reaches will do and lost tasks are run again.

A null text is read as empty and so holds the end id alone.  Documents without
an id come first; documents with the same id follow each other by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm import simple8b
from lotflow.llm.tokenizing import encoder, text_groups, tokenizer_file
from lotflow.session import new_work_dir

END_ID = 0
#: Ids decoded at a time, which bounds a worker's memory.
DECODED_TOGETHER = 1_000_000
_FILE = "shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, words binary, blocks array<int>, escapes binary"


def _cut(data: bytes, counts: np.ndarray, width: int) -> list[bytes]:
    """Slices of ``counts`` items of ``width`` bytes each."""
    ends = (np.cumsum(counts) * width).tolist()
    return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id`` and ``text`` with a tokenizer file's content into a new folder.

    Each document's ids are followed by ``end_id``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in text_groups(texts):
                ids, counts = encoder(tokenizer).encode(texts[part])
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                words, firsts, escapes, blocks = simple8b.encode(ids, counts)
                firsts = np.append(firsts, len(words))
                begins = np.cumsum(blocks) - blocks
                own = firsts[begins]
                held = np.diff(np.append(own, len(words)))
                escaped = escapes.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(counts), shard, np.int32)), batch["doc_id"][part],
                    pa.array(start + np.cumsum(counts) - counts), pa.array(counts),
                    pa.array(_cut(words.astype("<u8").tobytes(), held, 8), pa.binary()),
                    pa.ListArray.from_arrays(np.append(begins, len(firsts) - 1).astype(np.int32),
                                             (firsts[:-1] - np.repeat(own, blocks)).astype(np.int32)),
                    pa.array([escaped or None] * len(counts), pa.binary())],
                    names=["shard", "doc_id", "start_in_shard", "n_tokens", "words", "blocks", "escapes"])
                start += int(counts.sum())

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _FILE).write.mode("errorifexists").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    rows = spark.read.schema(_FILE).parquet(path)

    def decode(words: pa.Array, escapes: pa.Array, counts: pa.Array) -> pa.Array:
        counts, packed, found = counts.to_numpy(zero_copy_only=False), words.to_pylist(), []
        if escapes.null_count < len(escapes):  # escaped ids are numbered within a document's own list
            for held, escaped in zip(packed, escapes.to_pylist()):
                ids = simple8b.decode(np.frombuffer(held, "<u8"), np.frombuffer(escaped or b"", "<u8"))
                found.append(ids.astype("<u4").tobytes())
            return pa.array(found, pa.binary())
        for part in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(np.cumsum(counts) // DECODED_TOGETHER)) + 1):
            ids = simple8b.decode(np.frombuffer(b"".join([packed[i] for i in part]), "<u8"))
            found += _cut(ids.astype("<u4").tobytes(), counts[part], 4)
        return pa.array(found, pa.binary())

    # One row per file part, so the running total is over a small table.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens",
        F.arrow_udf(decode, "binary")("words", "escapes", "n_tokens").alias("ids"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's tokens, read them back and return where they lie, with a checksum."""
    path = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
