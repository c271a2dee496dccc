"""Near-duplicate documents by SimHash fingerprints, linked through a Golay code.

A fingerprint has one bit per majority vote over the hashes of the text's word
shingles.  Two fingerprints are linked if they differ in at most two bits.

The 64 bits are cut into three segments.  Two differing bits leave at least one
segment i unharmed with at most one error in segment i + 1, so the pair agrees
on segment i exactly and on segment i + 1 up to one bit.  The (23, 12) Golay
code finds the latter by equality: every word lies within 3 bits of exactly one
codeword, so a word one bit away lies within 4 bits of that codeword.  One side
files each fingerprint under its nearest codeword, the other looks under every
codeword within 4 bits (at most 6), and found pairs are verified.

Buckets with many different fingerprints are linked another exact way instead of
pair by pair: two fingerprints differ in at most two bits exactly if some word is
within one bit of both, and each word has at most 65 such fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.components import components
from lotflow.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 2

#: Widths of the three segments, lowest bits first.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b101011100011
#: Buckets with more fingerprints than this are linked by shared neighbours.
PAIRED_BUCKET = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, n = xxhash.xxh64_digest, len(words) - k + 1
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[k - 1:].tolist())])
    votes = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    for at in range(0, n, 1 << 16):  # bounds the unpacked bits of very long texts
        votes += np.unpackbits(table[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(hashed, "bigint").asNondeterministic()(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def error_patterns() -> np.ndarray:
    """Per syndrome, the errors of up to 4 bits that explain it, nearest first.

    2048 rows of 6; rows with a single explanation repeat it.
    """
    ones, found = 1 << np.arange(23), [np.zeros(1, np.int64)]
    for _ in range(4):
        found.append(np.unique(np.concatenate([found[-1][found[-1] & one == 0] | one for one in ones])))
    errors = np.concatenate(found)
    order = np.argsort(_syndrome(errors), kind="stable")
    errors, syndromes = errors[order], _syndrome(errors[order])
    first = np.searchsorted(syndromes, np.arange(2048))
    several = np.bincount(syndromes, minlength=2048) == 6
    return errors[first[:, None] + np.where(several[:, None], np.arange(6), 0)]


def bucket_keys(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Keys of fingerprints, (n, 3, 6): first the one filed under, then all looked under."""
    words, keys = words.astype(np.uint64), []
    at = np.cumsum((0,) + SEGMENTS)
    parts = [(words >> np.uint64(a) & np.uint64((1 << w) - 1)).astype(np.int64) for a, w in zip(at, SEGMENTS)]
    for i in range(3):
        fuzzy = parts[(i + 1) % 3]
        codewords = (fuzzy[:, None] ^ patterns[_syndrome(fuzzy)]) >> 11  # the 12 message bits name a codeword
        keys.append(i << 60 | parts[i][:, None] << 12 | codewords)
    return np.stack(keys, axis=1)


def _keys(fp: Column) -> Column:
    patterns = error_patterns()

    def keyed(words: pa.Array) -> pa.Array:
        keys = bucket_keys(words.to_numpy(zero_copy_only=False), patterns)
        return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 18, dtype=np.int32), keys.reshape(-1))

    return F.arrow_udf(keyed, "array<bigint>").asNondeterministic()(fp)


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints which differ in at most two bits.

    ``fps`` has one column ``fp`` of distinct values.  Pairs within large buckets
    may be linked through a third fingerprint; what is connected stays the same.
    """
    keyed = stage(fps.select("fp", _keys(F.col("fp")).alias("keys")), "fingerprint-keys")
    filed = keyed.select("fp", F.explode(F.array(*[F.col("keys")[i] for i in (0, 6, 12)])).alias("key"))
    looked = keyed.select("fp", F.explode(F.array_distinct("keys")).alias("key"))
    large = stage(filed.groupBy("key").count().where(F.col("count") > PAIRED_BUCKET).select("key"), "large-buckets")
    small = filed.join(large, "key", "left_anti").withColumnRenamed("fp", "b")
    pairs = (looked.withColumnRenamed("fp", "a").join(small, "key")
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    crowded = looked.join(large, "key", "left_semi").select("fp").distinct()
    near = F.transform(F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)]),
                       lambda flip: flip.bitwiseXOR(F.col("fp")))
    shared = (crowded.select("fp", F.explode(near).alias("word")).groupBy("word")
              .agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1)
              .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b"))
    return pairs.union(shared)


def near_duplicate_groups(rows: DataFrame) -> DataFrame:
    """``fp`` and ``group`` for every fingerprint that is linked to another one."""
    return components(fingerprint_links(rows.select("fp").where("fp is not null").distinct())).toDF("fp", "group")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Documents with ``fp`` and their group's smallest ``doc_id``.

    Texts without words, null ones included, share fingerprint 0 and so one
    group.  A group of documents that all lack an id has a null ``component_id``.
    """
    rows = stage(docs.select("doc_id", fingerprints(F.col("text")).alias("fp")), "fingerprints")
    groups = stage(near_duplicate_groups(rows), "fingerprint-groups")
    least = rows.groupBy("fp").agg(F.min("doc_id").alias("least")).join(groups, "fp", "left")
    group = F.coalesce("group", "fp")
    smallest = least.groupBy(group.alias("group")).agg(F.min("least").alias("component_id"))
    named = least.select("fp", group.alias("group")).join(smallest, "group").select("fp", "component_id")
    return rows.join(named, "fp")


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    The smallest ``doc_id`` stays; among equal or missing ids, one row of them.
    """
    names = docs.columns
    rows = stage(docs.select(F.struct(*[docs[c] for c in names]).alias("row"), fingerprints(docs["text"]).alias("fp"),
                             F.monotonically_increasing_id().alias("at")), "fingerprinted")
    groups = near_duplicate_groups(rows)
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "at")
    first = rows.groupBy("fp").agg(F.min(order).alias("first")).join(groups, "fp", "left")
    kept = first.groupBy(F.coalesce("group", "fp")).agg(F.min("first").alias("first")).select("first.at")
    return rows.join(kept, "at", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    rows = fingerprinted(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
