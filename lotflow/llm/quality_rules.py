"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger stores the measurements and
one bit per failed rule; a policy is a mask over those bits, so a new policy or
an ablation is arithmetic over the stored bits and never reads the texts again.

Null and empty texts have no words: every measurement is 0 and the word-count
rule fails.  Repeated rows are measured alike.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_exclaim")

#: Rules in bit order: each tells from the measurements, ``m(name)``, whether a text fails.
RULES = {
    "few_words": lambda m: m("n_words") < 50,
    "repeated_words": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word_length": lambda m: ~m("word_chars").between(3 * m("n_words"), 10 * m("n_words")),
    "repeated_lines": lambda m: (m("n_lines") >= 5) & (2 * m("n_dup_lines") > m("n_lines")),
    "shouting": lambda m: 2 * m("n_upper") > m("word_chars"),
    "exclamations": lambda m: 5 * m("n_exclaim") > m("n_words"),
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_BLANKS = " \t\n\r\x0b\x0c"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#*$%&|<>"


def _repeated(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers = dict(zip(dict.fromkeys(words), count()))
    code = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = code[:-1] * len(numbers) + code[1:]
    if len(numbers) > 2_000_000:  # keeps the third word's product within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + code[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(windows)] |= twice
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (len(words), len(text) - sum(map(text.count, _BLANKS)),
            len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            _repeated(words), len(lines), len(raw) - len(raw.translate(None, _UPPER)),
            raw.count(b"!"))


def measurements(text: Column) -> Column:
    """A struct of all measurements of a text column."""
    def measure(texts: pa.Array) -> pa.Array:
        found = np.array([measure_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=list(MEASURES))

    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"
    return F.arrow_udf(measure, kind).asNondeterministic()(text)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failure_bits`` of every document."""
    found = docs.select("doc_id", measurements(F.col("text")).alias("m")).select("doc_id", "m.*")
    return found.withColumn("failure_bits", failure_bits())


def failure_bits(m: Callable[[str], Column] = F.col) -> Column:
    """Bit i is set if rule i fails; ``m`` finds a measurement's column by name."""
    bits = F.lit(0).cast("long")
    for i, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(m), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def passes(policy: str, bits: Column) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that it alone fails.

    Works on the distinct bit patterns, so each document is counted once however
    many rules there are.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    patterns = (ledger_rows.groupBy(F.col("failure_bits").bitwiseAND(mask).alias("bits"))
                .agg(F.count("*").alias("n")))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    names = docs.columns
    measured = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), measurements(docs["text"]).alias("m"))
    return measured.where(passes(policy, failure_bits(lambda name: F.col(f"m.{name}")))).select("row.*")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    rows = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", *MEASURES[:5],
                       (~passes("base", F.col("failure_bits"))).alias("base_failed"),
                       passes("v1", F.col("failure_bits")).alias("kept"), "failure_bits")
