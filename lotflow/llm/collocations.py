"""Phrases of two or three words whose words stand together more often than chance suggests.

Every place in a text is a suffix pointer, of which at most three words count.
Tasks first count equal phrases within their own texts and send them on by a hash
of all their words, so a phrase that fills a third of the corpus arrives as one
entry per block of text.  Where they meet, a multikey three-way quicksort splits
the pointers word by word around pivots: the partition equal to the pivot is
split by the next word, and at full depth its size is the phrase's count.
Partitions with fewer occurrences than asked for are abandoned at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.tokenizing import runs
from lotflow.session import stage

MOST_WORDS = 3
LEAST_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one covers this percentage of its occurrences.
COVERED = 50

#: Bytes of text counted at a time, and bytes of text whose phrases meet in one group.
BLOCK_BYTES, GROUP_BYTES = 1 << 21, 1 << 22
#: Parts in which a language's phrases are ranked before their best ones are.
PARTS = 64

_END = 0xFF  # ends a word in a block of phrases; UTF-8 has no such byte
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of byte strings that lie one after another."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-case words of texts that lie in a row, with their piece and their text's number.

    Pieces end at punctuation, line ends and the ends of texts.
    """
    kind, first = _KIND[data], np.zeros(len(data), bool)
    first[starts[starts < len(data)]] = True
    word = kind == _WORD
    begins = word & first
    begins[1:] |= word[1:] & ~word[:-1]
    begins[:1] = word[:1]
    begins = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(word)[begins] - 1, word.sum())
    return (_strings(_LOWER[data[word]], offsets), np.cumsum((kind == _BREAK) | first)[begins],
            np.searchsorted(starts, begins, "right") - 1)


def count_phrases(texts: pa.Array, langs: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct phrases of some texts: the words used, (n, 4) codes into them and counts.

    The codes name the language and up to three words; -1 stands for no word.  A
    phrase without words counts all words of its language.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    words, piece, text = split_words(data, offsets[:-1] - offsets[0])
    words, langs = words.dictionary_encode(), langs.cast(pa.binary()).dictionary_encode()
    names = pa.concat_arrays([words.dictionary, langs.dictionary])
    n_words, lang = len(words.dictionary), np.asarray(langs.indices)[text]
    # A language's word is one code from here on.
    one, tokens = pd.factorize(lang.astype(np.int64) * max(n_words, 1) + np.asarray(words.indices))
    parts = np.stack([tokens // max(n_words, 1) + n_words, tokens % max(n_words, 1)], axis=1)

    none = np.full((len(parts), 1), -1)
    totals = np.bincount(lang, minlength=len(langs.dictionary))
    found = [(np.stack([np.arange(len(totals)) + n_words] + [np.full(len(totals), -1)] * 3, axis=1), totals),
             (np.hstack([parts, none, none]), np.bincount(one, minlength=len(parts)))]
    at = np.flatnonzero(piece[1:] == piece[:-1])
    two, pairs = pd.factorize(one[at].astype(np.int64) * len(parts) + one[at + 1])
    a, b = np.divmod(pairs, max(len(parts), 1))
    found.append((np.hstack([parts[a], parts[b, 1:], none[:1].repeat(len(a), 0)]), np.bincount(two, minlength=len(pairs))))
    more = np.flatnonzero(piece[at + 1] == piece[np.minimum(at + 2, len(piece) - 1)])
    more = more[at[more] + 2 < len(piece)]
    triples, counts = np.unique(two[more].astype(np.int64) * len(parts) + one[at[more] + 2], return_counts=True)
    ab, c = np.divmod(triples, max(len(parts), 1))
    found.append((np.hstack([parts[a[ab]], parts[b[ab], 1:], parts[c, 1:]]), counts))
    codes, counts = (np.concatenate(x) for x in zip(*found))
    return names, codes[counts > 0], counts[counts > 0]


def _blocks(names: pa.Array, codes: np.ndarray, counts: np.ndarray, groups: int) -> pa.RecordBatch:
    """Phrases as one row per group: their words, each with an end mark, and their counts, both compressed."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in names.to_pylist()] + [0], np.uint64)
    mixed = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    group = (mixed % np.uint64(groups)).astype(np.min_scalar_type(groups))
    order = np.argsort(group, kind="stable")
    group, codes, counts = group[order], codes[order].ravel(), counts[order]
    # One more name, the empty one, stands for no word.
    ends = np.frombuffer(names.buffers()[1], np.int32)[names.offset:names.offset + len(names) + 1].astype(np.int64)
    starts, sizes = np.append(ends[:-1], ends[-1]), np.append(np.diff(ends), 0)
    size = sizes[codes] + 1
    data = np.append(np.frombuffer(names.buffers()[2] or b"", np.uint8), np.uint8(_END))
    places = runs(starts[codes], size)
    after = np.cumsum(size)
    places[after - 1] = len(data) - 1
    rows = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1))
    bounds = np.append(rows, len(group))
    ends, data = np.append(0, after)[bounds * (MOST_WORDS + 1)].tolist(), data[places]
    pack = zstandard.ZstdCompressor(1).compress
    return pa.RecordBatch.from_arrays([
        pa.array(group[rows].astype(np.int64)), pa.array([pack(data[i:j]) for i, j in zip(ends, ends[1:])], pa.binary()),
        pa.array([pack(counts[i:j].astype("<i8")) for i, j in zip(bounds, bounds[1:])], pa.binary())],
        names=["group", "phrases", "counts"])


def equal_partitions(keys: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``keys`` whose ``sizes`` add up to ``least`` or more: a pointer to one of each, and the sum.

    A multikey three-way quicksort.  All partitions are split at the same time,
    each around its middle pointer's key at the partition's own depth.
    """
    pointers, part, depth = np.arange(keys.shape[1]), np.zeros(keys.shape[1], np.int64), np.zeros(1, np.int64)
    found, totals = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(pointers):
        first = np.searchsorted(part, np.arange(len(depth) + 1))
        key = keys[depth[part], pointers]
        pivot = key[(first[:-1] + first[1:]) // 2]
        side = 3 * part + 1 + np.sign(key - pivot[part])
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        total = np.bincount(side, sizes[pointers], 3 * len(depth)).astype(np.int64)
        depth = np.repeat(depth, 3)
        depth[1::3] += 1
        large, full = total >= least, depth == len(keys)
        found.append(pointers[np.searchsorted(side, np.flatnonzero(large & full))])
        totals.append(total[large & full])
        large &= ~full
        stay = large[side]
        pointers, part, depth = pointers[stay], (np.cumsum(large) - 1)[side[stay]], depth[large]
    return np.concatenate(found), np.concatenate(totals)


def _merge(blocks: pa.Table, least: int) -> pa.Table:
    """The phrases of one group that occur ``least`` times or more."""
    unpack = zstandard.ZstdDecompressor().decompress
    data, sizes = (np.frombuffer(b"".join(unpack(x.as_py()) for x in blocks[c]), kind) for c, kind in (("phrases", "u1"), ("counts", "<i8")))
    ends = np.flatnonzero(data == _END)
    words = _strings(data[data != _END], np.append(0, ends - np.arange(len(ends)))).dictionary_encode()
    keys = np.asarray(words.indices).reshape(-1, MOST_WORDS + 1).T
    # Phrases whose hash is rare are rare themselves: most never reach the sort.
    mixed = np.zeros(keys.shape[1], np.uint64)
    for key in keys:
        mixed = (mixed + key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed >> np.uint64(42)).astype(np.int64)
    often = np.flatnonzero(np.bincount(mixed, sizes, 1 << 22)[mixed] >= least)
    pointers, totals = equal_partitions(keys[:, often], sizes[often], least)
    names = np.array(words.dictionary.cast(pa.string()).to_pylist(), object)
    rows = names[keys[:, often[pointers]]].T.tolist() if len(pointers) else []
    phrases = [[w for w in row[1:] if w] for row in rows]
    return pa.table({"lang": pa.array([row[0] for row in rows], pa.string()),
                     "phrase": pa.array([" ".join(p) for p in phrases], pa.string()),
                     "words": pa.array(map(len, phrases), pa.int32()), "n": pa.array(totals, pa.int64())})


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` for phrases of up to three words found ``least`` times or more.

    The empty phrase counts all words of its language.
    """
    rows = docs.select(F.coalesce(docs["text"], F.lit("")).alias("text"), F.coalesce(docs["lang"], F.lit("und")).alias("lang"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.asarray(pa.compute.binary_length(batch["text"])).astype(np.int64))
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
                part = batch.slice(start, stop - start)
                yield _blocks(*count_phrases(part["text"], part["lang"]), groups)
                start = stop

    blocks = rows.mapInArrow(count, "group bigint, phrases binary, counts binary")
    return blocks.groupBy("group").applyInArrow(lambda group: _merge(group, least), "lang string, phrase string, words int, n bigint")


def _part(first: int, size: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by the strength of their weakest cut.

    ``a``, ``l`` and ``r`` count the phrase and the parts before and after that cut;
    ``score`` is a * a / (l * r) in millionths, and ``n`` counts the language's words.
    Phrases that mostly occur within a longer one are left out.  Null texts are
    empty, a null ``lang`` is ``und``, and repeated rows count each time.
    """
    counts = stage(phrase_counts(docs, least), "phrases")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cut = [F.struct(F.lit(k).alias("k"), _part(1, k).alias("left"), F.expr(f"array_join(slice(split(phrase, ' '), {k + 1}, words), ' ')").alias("right"))
           for k in range(1, MOST_WORDS)]
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.array(*cut)).alias("cut")).where("cut.k < words")
    parts = counts.select("lang", "phrase", "n")
    cuts = (cuts.select("lang", "phrase", "a", "cut.*")
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    exact = "(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    weakest = (cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.*"))
    inner = F.explode(F.array(_part(1, 2), _part(2, 2))).alias("phrase")
    longer = phrases.where("words = 3").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part")
    best = kept.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    words = counts.where("words = 0").select("lang", "n")
    return best.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
