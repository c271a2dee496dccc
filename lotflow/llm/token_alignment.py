"""How the tokens of two tokenizers line up over the same texts.

Byte offsets where tokens of both end cut a text into groups.  A link is a token
of A and one of B whose bytes overlap; how often two ids are linked in the whole
corpus tells which id of B stands for which id of A.

Most groups hold one token of each side with the same bytes.  An array that maps
each id of A to the id of B with the same bytes recognises them, so they are
counted in a vector as long as A's vocabulary.  Only pairs from other groups are
shuffled, each once per block of texts.

Texts are compared with a space before them, as B's tokenizer reads them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.tokenizing import TextEncoder, runs, text_groups, tokenizer_file
from lotflow.session import stage

#: Characters aligned at a time.
BLOCK_CHARS = 1_500_000
#: Words whose ids of A a worker remembers, beside both tokenizers.
MOST_WORDS = 300_000

_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_NUMBERS = ["doc_id", *_SIZES, "same", "same_n", "pairs", "pair_n"]
#: One row per block of texts, with an item per document, per id in regular groups and per pair in others.
#: ``links`` names each link's id of A, or its pair by its place after the ids of A.
_BLOCK = pa.schema([("block", pa.string()), *((c, pa.list_(pa.int64())) for c in _NUMBERS),
                    ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary())])
_BLOCK_SQL = f"block string, {', '.join(f'{c} array<bigint>' for c in _NUMBERS)}, groups_sha256 array<string>, links binary"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and that byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(plain))
    return {chr(c): b for c, b in [*zip(plain, plain), *zip(range(256, 512), other)]}


class TokenizerPair:
    """Both tokenizers with the bytes of their ids."""

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TextEncoder(a, MOST_WORDS), SentencePieceProcessor(model_proto=b)
        self.a.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        ids = {token: i for i, token in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i)}
        self.same = np.array([ids.get(token, -1) for token in self.a_bytes])
        # Ids as they are written in groups, by what follows: another id, or the end of the side.
        self.written = [f"{i}{end}".encode() for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                        for i in range(n) for end in ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B in a row, with each text's number of them; none for texts that either does not give back."""
        spaced = [" " + t if t else "" for t in texts]
        a, n_a = self.a.encode(spaced)
        b = self.b.encode(texts, num_threads=1)
        n_b = np.array(list(map(len, b)), np.int64)
        b = np.fromiter((i for ids in b for i in ids), np.int64, int(n_b.sum()))
        good = np.zeros(len(texts), bool)
        for k, (text, i, j) in enumerate(zip(spaced, np.cumsum(n_a), np.cumsum(n_b))):
            good[k] = text and all(b"".join(map(table.__getitem__, ids.tolist())) == text.encode() for table, ids in (
                (self.a_bytes, a[i - n_a[k]:i]), (self.b_bytes, b[j - n_b[k]:j])))
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        return a.astype(np.int64), n_a * good, b, n_b * good

    def align(self, texts: list[str]) -> dict:
        """The columns of a block of texts."""
        a, n_a, b, n_b = self.encode(texts)
        n_ids, a_ends, b_ends = len(self.a_bytes), np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last = np.searchsorted(b_ends, a_ends)  # the token of B that holds the last byte of each token of A
        cut = b_ends[last] == a_ends
        first = np.append(0, (last + cut)[:-1])[:len(a)]
        size = last - first + 1
        opened = np.append(True, cut[:-1])[:len(a)]
        regular = opened & cut & (size == 1) & (self.same[a] == b[first])

        b_cut = np.zeros(len(b), bool)
        b_cut[last[cut]] = True
        a_group, b_group = np.cumsum(cut) - cut, np.cumsum(b_cut) - b_cut
        order = np.empty(len(a) + len(b), np.int64)  # each group's tokens of A, then those of B
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + cut
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 2 * (n_ids + b) + b_cut
        ends = np.cumsum(n_a + n_b)
        digests = [hashlib.sha256(b"".join(map(self.written.__getitem__, order[i:j].tolist()))[:-1]).hexdigest() if j > i else ""
                   for i, j in zip(ends - n_a - n_b, ends)]

        links = np.repeat(a, size)
        odd = np.repeat(~regular, size)
        places, pairs = pd.factorize((links * len(self.b_bytes) + b[runs(first, size)])[odd])
        links[odd] = n_ids + places
        same = np.bincount(a[regular], minlength=n_ids)
        texts_end = np.cumsum(n_a)
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum([cut, size], axis=1)], axis=1)
        n_groups, n_links = sums[:, texts_end] - sums[:, texts_end - n_a]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests,
                "same": np.flatnonzero(same), "same_n": same[same > 0], "pairs": pairs,
                "pair_n": np.bincount(places, minlength=len(pairs)), "links": zstandard.ZstdCompressor(1).compress(links.astype("<u4"))}


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: bytes) -> TokenizerPair:
    """This worker's tokenizers; only the latest are kept."""
    return TokenizerPair(a, b)


def _aligned_blocks(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in text_groups(texts, BLOCK_CHARS):
                row = tokenizer_pair(a, b).align(texts[part])
                row |= {"block": f"{TaskContext.get().partitionId()}-{n}", "doc_id": batch["doc_id"][part].to_pylist()}
                yield pa.RecordBatch.from_pylist([row], _BLOCK)
                n += 1

    return stage(docs.select("doc_id", "text").mapInArrow(align, _BLOCK_SQL), "aligned-texts")


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """A table of at most one row per vocabulary id, as an array."""
    found, table = np.zeros(size, np.int64), rows.toPandas()
    found[table.iloc[:, 0]] = table.iloc[:, 1]
    return found


def align_tokens(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """How many tokens, groups and links every document has, and how common its links are.

    ``a`` is the content of a byte-level tokenizer's file, ``b`` that of a
    SentencePiece model.  ``count_sum`` adds up, over a document's links, how often
    their two ids are linked in all documents; ``n_best`` counts the links that no
    other id of A beats for their id of B.  ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer does not give back byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows count each time.
    """
    tokenizers, spark = tokenizer_pair(a, b), docs.sparkSession
    n_a, n_b, same = len(tokenizers.a_bytes), len(tokenizers.b_bytes), tokenizers.same
    blocks = _aligned_blocks(docs, a, b)
    # Both tables sent from here have at most one row per id of a vocabulary.
    regular = blocks.select(F.explode(F.arrays_zip("same", "same_n")).alias("x")).groupBy("x.same").agg(F.sum("x.same_n"))
    of_same = pd.DataFrame({"pair": np.arange(n_a) * n_b + same, "n": _vector(regular, n_a)})[same >= 0]
    of_same = spark.createDataFrame(of_same, "pair bigint, n bigint")
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "pair_n")).alias("x")).select(F.col("x.pairs").alias("pair"), F.col("x.pair_n").alias("n"))
              .union(of_same).groupBy("pair").agg(F.sum("n").alias("n")))
    counts = stage(counts, "pair-counts")
    best = _vector(counts.groupBy(F.col("pair") % n_b).agg(F.max("n")), n_b)
    same_n = _vector(counts.join(F.broadcast(of_same.select("pair")), "pair").select(F.expr(f"pair div {n_b}"), "n"), n_a)
    same_best = same_n == best[same]

    # Every block learns the counts of its own pairs, in the order in which its links name them.
    known = (blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").groupBy("block")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "n"))), lambda x: x["n"]).alias("n")))
    columns = ["doc_id", *_SIZES, "n_best", "count_sum", "groups_sha256"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].values for c in ["doc_id", *_SIZES, "pairs", "n", "groups_sha256"]}
                n = np.asarray(row["n"] if row["n"] is not None else [], np.int64)
                links = np.frombuffer(zstandard.ZstdDecompressor().decompress(batch["links"][i].as_py()), "<u4")
                often = np.append(same_n, n)[links]
                wins = np.append(same_best, n == best[np.asarray(row["pairs"]) % n_b])[links]
                ends = np.cumsum(row["n_links"])
                for name, values in (("n_best", wins), ("count_sum", often)):
                    row[name] = np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
                yield pa.RecordBatch.from_arrays([pa.array(row[c]) for c in columns], names=columns)

    schema = ", ".join(f"{c} bigint" for c in columns[:-1]) + ", groups_sha256 string"
    return (blocks.select("block", "doc_id", *_SIZES, "pairs", "groups_sha256", "links").join(known, "block", "left")
            .mapInArrow(add_up, schema))


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up over every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), model)
