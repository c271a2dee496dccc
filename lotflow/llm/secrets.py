"""Secrets in texts, with each distinct text scanned once per version of a rule.

Texts are addressed by the SHA-256 of their content.  A ledger folder remembers
which rules, in which version, have seen which content, and what they found.  A
scan therefore reads only content that is new to a rule, however many paths,
documents or historical versions hold it, and joins findings back to all of them.

A rule's matches are the leftmost, non-overlapping ones of its pattern; those
whose value is too short are dropped afterwards, so they still use up their text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.session import new_work_dir, path_exists, stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Raise ``version`` with every change, so that old texts are scanned again."""

    name: str
    pattern: str
    least: int = 1          #: shortest value, in characters
    group: int = 0          #: the group that holds the value
    hint: str = ""          #: text that every match contains, looked for first
    version: int = 1


#: Kinds of secrets, in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}+", 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?",
         hint="PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", hint="xox"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", hint="eyJ"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{3,100}@", hint="://"),
)

#: Up to this many new texts, their addresses (32 bytes each) are sent to every task.
SENT_ADDRESSES = 100_000

LEDGER = "blob binary, rules array<string>, findings array<struct<rule string, start int, end int>>"


def _key(rule: Rule) -> str:
    return f"{rule.name}/{rule.version}"


def _addressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``blob``, the address of its content; null texts are empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"], text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))


def _matches(rule: Rule) -> Column:
    """The rule's matches in ``text``, each with the length of the text before it; null without any."""
    def sizes(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)), F.char_length)

    gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    may = F.col("text").rlike(rule.pattern)
    if rule.hint:
        may = F.contains("text", F.lit(rule.hint)) & may
    hit = F.struct(F.lit(_key(rule)).alias("rule"), F.lit(rule.least).alias("least"),
                   F.arrays_zip(gaps.alias("gap"), sizes(0).alias("size"), sizes(rule.group).alias("value")).alias("matches"))
    return F.when(F.array_contains("rules", _key(rule)) & may, hit)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows of distinct texts (``blob``, ``text``) and the ``rules`` that have not seen them.

    Places come from running totals over the pieces of a text.  Rows stay where
    their address put them, so nothing is shuffled here.
    """
    hits = blobs.select("blob", "rules", F.explode_outer(F.array_compact(F.array(*map(_matches, rules)))).alias("hit"))
    pieces = hits.select("blob", "rules", "hit.rule", "hit.least", F.posexplode_outer("hit.matches").alias("at", "piece"))
    so_far = F.sum(F.col("piece.gap") + F.coalesce("piece.size", F.lit(0))).over(
        Window.partitionBy("blob", "rule").orderBy("at"))
    found = F.struct("rule", (F.col("end") - F.col("piece.size")).alias("start"), "end")
    return (pieces.withColumn("end", so_far.cast("int")).groupBy("blob")
            .agg(F.first("rules").alias("rules"),
                 F.collect_list(F.when(F.col("piece.value") >= F.col("least"), found)).alias("findings")))


def scan_new(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Add to the ledger folder what ``rules`` find in texts that they have not seen."""
    spark, texts = docs.sparkSession, _addressed(docs)
    wanted = F.array(*[F.lit(_key(r)) for r in rules])
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
        new = (texts.select("blob").distinct().join(seen, "blob", "left")
               .select("blob", F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen")).alias("rules")))
        new = stage(new.where(F.size("rules") > 0), "unseen-texts")
        if new.count() <= SENT_ADDRESSES:  # leaves the other texts where they are
            texts = texts.join(F.broadcast(new.select("blob")), "blob", "left_semi")
    else:
        new = None
    # Copies meet before the shuffle, so a text that fills a third of the table does no harm.
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    blobs = blobs.withColumn("rules", wanted) if new is None else blobs.join(new, "blob")
    _scan(blobs, rules).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` of every document, after scanning what is new.

    Findings are structs of ``start``, ``place`` (of the kind in ``rules``), ``end``
    (exclusive) and ``kind``, sorted by them; places count characters from 0.
    Documents with a null or empty text have none.  Repeated rows stay, each with
    its findings; other columns are left out.
    """
    scan_new(docs, ledger, rules)
    place = F.array_position(F.array(*[F.lit(_key(r)) for r in rules]), F.col("f.rule")).cast("int")
    kind = F.element_at(F.array(*[F.lit(r.name) for r in rules]), F.col("place") + 1)
    known = (docs.sparkSession.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("findings").alias("f"))
             .select("blob", "f.*", (place - 1).alias("place")).where("place >= 0")
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "place", "end", kind.alias("kind")))).alias("findings")))
    return (_addressed(docs).select("doc_id", "blob").join(known, "blob", "left")
            .select("doc_id", F.coalesce("findings", F.array().cast(known.schema["findings"].dataType)).alias("findings")))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, from a ledger of its own."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "secrets"))
    base = F.filter("findings", lambda f: f["place"] < 3)
    counts = [F.size(F.filter("findings", lambda f: f["kind"] == rule.name)).cast("long").alias(f"n_{rule.name}")
              for rule in RULES[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
