"""Removes lines that repeat an earlier line of the corpus, word for word or nearly so.

An exact set-similarity join.  A line is its set of lower-cased words, and a line
goes if the Jaccard similarity to any earlier line is at least ``SIMILARITY``.
Lines are ordered by ``doc_id`` (missing ones last) and their place in the text.
Lines with fewer than ``MIN_WORDS`` different words go only as exact copies, and only if
they have ``MIN_LETTERS`` or more: shorter ones are headings and closings, which
recur in unrelated documents.

1. Lines with equal text count as one, the earliest; the others go.
2. Words are ordered from long to short, since long words are rare.  Lines meet by two words
   that follow each other in this order.  A word that only one of two lines has parts at most
   two such pairs, so similar lines still share a pair among the longest words of each.
   Longer runs would part more often and so reach further down, to common words.
3. Lines that meet must also fit in length, and in a sketch whose differing bits never exceed
   the differing words.  It is wide enough to leave hardly any but similar lines.
4. What is left is verified on the lines' words.

In a short list of lines that meet, all are compared.  In a long one, each line first meets its few
predecessors and the list's earliest line, which settles copies of one passage, however many there are.
Then unsettled lines meet the whole of all their long lists.  Pairs of words are looked up for a
share of them at a time, so that the disk never holds them all.

Spark's own functions do all of the work.  Documents are always shuffled to meet their lines,
of which there are as many as the corpus is large; other joins are picked by size.  A null
text stays null; a document that loses all its lines keeps an empty text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.rows import numbered
from lotflow.session import delete_path, new_work_dir, stage

SIMILARITY = 0.8
MIN_WORDS = 5
#: Letters and digits that make a line of few words long.
MIN_LETTERS = 60
#: A letter of a script without blanks between words says about as much as three others.
_DENSE = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Words of so many bytes or more have 64 bits of a line's sketch to themselves, the others 64 more.
LONG = 8
#: Lines that meet by a pair of words are all compared at once if there are this many at most.
RARE = 8
#: Predecessors that each line of a longer list meets at once.
PREDECESSORS = 2
#: About so many pairs of words a line are looked up at a time.
ENTRIES_AT_ONCE = 10

_BLANKS = "\t\r\x0b\x0c"


def _split(text: Column) -> Column:
    """The lower-cased words of a text, some of them empty."""
    # Replacing characters is slow, and few texts have anything to replace.
    odd = reduce(or_, [text.contains(blank) for blank in _BLANKS])
    return F.split(F.lower(F.when(odd, F.translate(text, _BLANKS, " " * len(_BLANKS))).otherwise(text)), " ")


def _words(line: Column) -> Column:
    """The hashes of a line's different words."""
    return F.array_distinct(F.transform(F.array_remove(_split(line), ""), lambda word: F.xxhash64(word)))


def _is_short(line: Column) -> Column:
    """Whether a line may recur: it has few different words and few letters."""
    letters = F.regexp_count(line, F.lit(r"[\p{L}\p{N}]")) + 2 * F.regexp_count(line, F.lit(_DENSE))
    return (F.size(_words(line)) < MIN_WORDS) & (letters < MIN_LETTERS)


def _ranked(rows: DataFrame) -> DataFrame:
    """Texts with their row's number and their rank; those without an id come last."""
    return rows.select(F.coalesce("doc.doc_id", F.lit((1 << 63) - 1)).alias("rank"), "at", "doc.text")


def _lines(docs: DataFrame) -> DataFrame:
    """``first``, a line's place in the corpus, and its text."""
    return docs.select("*", F.posexplode(F.split("text", "\n")).alias("no", "line")).select(
        F.struct("rank", "at", "no").alias("first"), "line")


def _by_document(lines: DataFrame) -> DataFrame:
    """Places of lines as one row per document: ``at`` and the numbers of its lines."""
    return stage(lines.groupBy(F.col("first.at").alias("at")).agg(F.collect_set("first.no").alias("gone")), "lines")


def _repeats(docs: DataFrame) -> DataFrame:
    """Places of lines whose very text occurs earlier."""
    marks = _lines(docs).select("first", F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
    several = marks.groupBy("h", "g").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1")
    return marks.join(stage(several.drop("n"), "repeated-lines"), ["h", "g"]).where("first > least").select("first")


def _signatures(lines: DataFrame) -> DataFrame:
    """Each line's size, sketch and ``keys``, the pairs of neighbours among its longest words."""
    def ranked(word: Column) -> Column:
        return F.call_function("shiftleft", F.octet_length(word).cast("long"), F.lit(56)).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))

    def sketch(words: Column) -> Column:
        def toggled(bits: Column, word: Column) -> Column:
            return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                   word.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(words, F.lit(0).cast("long"), toggled)

    words = F.array_distinct(F.transform(F.array_remove(_split(F.col("line")), ""), ranked))
    # A mark sorted in with the words tells where the long ones end.
    mark = F.lit(LONG << 56).cast("long")
    # Lines of few words are left out by their keys: Spark would split lines twice to filter them first.
    signed = lines.select("first", F.sort_array(F.array_append(words, mark), asc=False).alias("marked")).select(
        "first", "marked", F.array_position("marked", mark).cast("int").alias("end")).select(
        "first", (F.size("marked") - 1).alias("n"), sketch(F.slice("marked", F.lit(1), F.col("end") - 1)).alias("long"),
        sketch(F.slice("marked", F.col("end") + 1, F.size("marked"))).alias("short"),
        F.array_remove("marked", mark).alias("longest"))
    # Of n words up to (1 - SIMILARITY) * n may be missing in a similar line, each from two pairs.
    most = F.floor(2 * (1 - SIMILARITY) * F.col("n") + 1e-9).cast("int") + 1
    pairs = F.transform(F.slice("longest", F.lit(2), most), lambda word, at: F.xxhash64(word, F.get("longest", at)))
    keys = F.when(F.col("n") < MIN_WORDS, F.array().cast("array<bigint>")).otherwise(pairs)
    return signed.select(F.monotonically_increasing_id().alias("id"), "first", "n", "long", "short", keys.alias("keys"))


def _shared(lines: DataFrame, turn: int, turns: int) -> DataFrame:
    """This turn's share of the pairs of words that several lines have: a row per line, and how ``many`` there are."""
    entries = lines.select("id", F.explode("keys").alias("key")).where(F.pmod("key", F.lit(turns)) == turn)
    return entries.withColumn("many", F.count("*").over(Window.partitionBy("key"))).where("many > 1")


def _apart(a: Column, b: Column) -> Column:
    """Bits in which the sketches of two lines differ."""
    return F.bit_count(a["long"].bitwiseXOR(b["long"])) + F.bit_count(a["short"].bitwiseXOR(b["short"]))


def _may_match(a: Column, b: Column) -> Column:
    """Whether two lines that meet can still be similar enough."""
    n, m = a["n"], b["n"]
    shared = F.ceil(SIMILARITY / (1 + SIMILARITY) * (n + m) - 1e-9)
    return ((F.least(n, m) >= SIMILARITY * F.greatest(n, m) - 1e-9)
            & (_apart(a, b) <= n + m - 2 * shared))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Places of lines that are similar to the earlier line they are paired with."""
    pairs = stage(pairs.distinct(), "line-pairs")
    places = pairs.select("first").union(pairs.select("earlier")).distinct()
    wanted = _by_document(places)
    lines = docs.join(wanted.hint("shuffle_hash"), "at").select("rank", "at", "gone", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    words = stage(lines.where(F.array_contains("gone", F.col("no"))).select(
        F.struct("rank", "at", "no").alias("first"), _words(F.col("line")).alias("words")), "line-words")
    both = pairs.join(words, "first").join(words.toDF("earlier", "others"), "earlier")
    shared = F.size(F.array_intersect("words", "others"))
    return both.where(shared >= SIMILARITY * (F.size("words") + F.size("others") - shared) - 1e-9).select("first").distinct()


def _near(entries: DataFrame) -> DataFrame:
    """Lines with an earlier one, the list's first or one just before, that may be similar; ``apart`` are their differing bits."""
    in_order = Window.partitionBy("key").orderBy("first")
    entry = F.struct("first", "n", "long", "short")
    others = {"head": F.first(entry).over(in_order)} | {
        f"back{k}": F.lag(entry, k).over(in_order) for k in range(1, PREDECESSORS + 1)}
    lists = entries.select(entry.alias("entry"), *[other.alias(name) for name, other in others.items()])
    own = F.col("entry")
    met = F.coalesce(*[F.when((F.col(name)["first"] < own["first"]) & _may_match(own, F.col(name)), F.col(name)) for name in others])
    return lists.select("entry", met.alias("met")).where("met is not null").select(
        "entry.first", F.col("met.first").alias("earlier"), _apart(own, F.col("met")).alias("apart"))


def _all(entries: DataFrame, unsettled: Column | None = None, once: Column | None = None) -> DataFrame:
    """Pairs of an ``unsettled`` line and any earlier one of its lists that may be similar."""
    entry = F.struct(*[c for c in entries.columns if c != "key"])
    one, other = (entries.select("key", entry.alias(name)) for name in ("one", "other"))
    # Both sides have the same columns, so that Spark shuffles the entries once.
    met = [unsettled, F.col("other.first") < F.col("one.first"), _may_match(F.col("one"), F.col("other")), once]
    return one.join(other, "key").where(reduce(and_, [m for m in met if m is not None])).select("one.first", F.col("other.first").alias("earlier"))


def repeated_lines(rows: DataFrame) -> DataFrame:
    """``at`` and ``gone``, the numbers of the lines that repeat earlier ones, of numbered rows."""
    docs = _ranked(rows)
    exact = _by_document(_repeats(docs))
    rest = docs.join(exact.hint("shuffle_hash"), "at", "left").select(
        "rank", "at", "gone", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    rest = rest.where(F.col("gone").isNull() | ~F.array_contains("gone", F.col("no"))).select(
        F.struct("rank", "at", "no").alias("first"), "line")
    spark = rows.sparkSession
    signed, lists = new_work_dir(spark, "line-signatures"), new_work_dir(spark, "line-lists")
    lines = stage(_signatures(rest), "line-signatures", signed)
    turns = max(1, round((lines.agg(F.avg(F.size("keys"))).first()[0] or 0) / ENTRIES_AT_ONCE))
    found = [new_work_dir(spark, "shared-pairs") for _ in range(turns)]
    shared = reduce(DataFrame.union, [stage(_shared(lines, turn, turns), "shared-pairs", path) for turn, path in enumerate(found)])
    entries = stage(shared.join(lines.drop("keys"), "id").drop("id"), "line-lists", lists)
    for path in (signed, *found):
        delete_path(spark, path)

    few, long = entries.where(F.col("many") <= RARE).drop("many"), entries.where(F.col("many") > RARE).drop("many")
    near = _near(long).groupBy("first").agg(F.min_by("earlier", "apart").alias("earlier"))
    near = stage(_verified(near.union(_all(few)), docs), "near-lines")
    lists_of = long.groupBy("first").agg(*[F.first(c).alias(c) for c in ("n", "long", "short")], F.collect_set("key").alias("keys"))
    long = lists_of.join(near.withColumn("found", F.lit(True)), "first", "left").select(
        "first", "n", "long", "short", "keys", F.col("found").isNotNull().alias("settled"), F.explode("keys").alias("key"))
    # Copies share many lists; they are paired in one of them.
    once = F.array_intersect("one.keys", "other.keys")[0] == F.col("key")
    far = _verified(_all(long, ~F.col("one.settled"), once), docs)
    delete_path(spark, lists)
    near = near.union(far)
    numbers = exact.select("at", F.explode("gone").alias("no")).union(near.select("first.at", "first.no"))
    return stage(numbers.groupBy("at").agg(F.collect_set("no").alias("gone")), "removed-lines")


def drop_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """Documents without the lines that repeat earlier ones; all columns stay.

    ``removed`` names a column to add: how many lines the document lost.
    """
    names, stored = docs.columns, numbered(docs)
    gone = repeated_lines(stored).select(F.col("at").alias("_at"), F.col("gone").alias("_gone"))
    lines = F.split("_row.text", "\n")
    kept = F.filter(lines, lambda line, no: ~F.array_contains("_gone", no) | _is_short(line))
    rows = (stored.toDF("_row", "_at").join(gone.hint("shuffle_hash"), "_at", "left")
            .withColumn("_kept", F.when(F.col("_gone").isNull(), lines).otherwise(kept)))
    text = F.array_join("_kept", "\n").alias("text")
    found = [text if c == "text" else F.col("_row")[c].alias(c) for c in names]
    if removed:
        found.append(F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias(removed))
    return rows.select(*found)


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many it lost."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="removed_lines")
