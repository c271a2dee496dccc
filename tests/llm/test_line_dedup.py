import random
import re

import pytest

from lotflow.llm import line_dedup


def brute(rows):
    """Texts by input position after comparing every line with all earlier ones."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
    seen, kept = [], {}
    for i in order:
        text = rows[i][1]
        if text is None:
            kept[i] = None
            continue
        lines = []
        for line in text.split("\n"):
            words = {w for w in re.split(r"[\x20\x09-\x0D]+", line.lower()) if w}
            if len(words) < line_dedup.MIN_WORDS or not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                lines.append(line)
            if len(words) >= line_dedup.MIN_WORDS:
                seen.append(words)
        kept[i] = "\n".join(lines)
    return [kept[i] for i in range(len(rows))]


@pytest.fixture(params=["-1", "10m"])
def joins(spark, request):
    """Joins that shuffle both sides, and joins that send the small side to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_same_lines_go_as_when_every_pair_is_compared(spark, joins):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [rng.choices(vocabulary, k=rng.randint(3, 30)) for _ in range(25)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return "  ".join(words).capitalize()

    rows = [(rng.choice([None, *range(200)]), "\n".join(line() for _ in range(rng.randint(1, 6))), "c") for _ in range(120)]
    rows += [(300 + i, "the very same line in many documents", "c") for i in range(30)]
    rows += [(5, None, "c"), (6, "", "c"), (7, "\n\nshort\nshort", None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, gone string, at int")
    docs = docs.coalesce(1)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert [r.text for r in sorted(found.collect(), key=lambda r: r["at"])] == brute(rows)


@pytest.mark.parametrize("rare, at_once", [(0, 100), (12, 1), (1000, 2)])
def test_lines_meet_by_pairs_of_common_words_in_any_number_of_turns(spark, monkeypatch, rare, at_once):
    monkeypatch.setattr(line_dedup, "RARE", rare)
    monkeypatch.setattr(line_dedup, "ENTRIES_AT_ONCE", at_once)
    rng = random.Random(rare)
    base = [rng.sample(range(50), rng.randint(5, 40)) for _ in range(12)]
    rows = []
    for i in range(150):
        words = rng.choice(base)
        changed = rng.sample(range(len(words)), min(len(words), rng.randint(0, 5)))
        rows.append((i, " ".join(f"w{rng.randrange(60) if at in changed else word}" for at, word in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [r.text for r in sorted(line_dedup.drop_repeated_lines(docs).collect())] == brute(rows)


def test_copies_of_one_passage_are_compared_once(spark, monkeypatch):
    compared, verified = [], line_dedup._verified

    def counting(pairs, docs):
        compared.append(pairs.distinct().count())
        return verified(pairs, docs)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{passage} copy{i}") for i in range(200)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {i: "" if i else f"{passage} copy0" for i in range(200)}
    assert sum(compared) == 199


def test_long_lines_that_only_share_their_longest_words_are_not_compared(spark, monkeypatch):
    compared, verified = [], line_dedup._verified

    def counting(pairs, docs):
        compared.append(pairs.distinct().count())
        return verified(pairs, docs)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    rng = random.Random(3)
    shared = "extraordinarily incomprehensible "
    rows = [(i, shared + " ".join(f"{rng.randrange(10 ** rng.choice([6, 10]))}" for _ in range(150))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == rows
    assert sum(compared) == 0


def test_unlike_copies_that_share_many_lists_are_paired_once(spark, monkeypatch):
    paired, verified = [], line_dedup._verified

    def counting(pairs, docs):
        paired.append((pairs.count(), pairs.distinct().count()))
        return verified(pairs, docs)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    rng = random.Random(8)
    rows = [(i, " ".join(f"word{at}" for at in sorted(rng.sample(range(40), 35)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [r.text for r in sorted(line_dedup.drop_repeated_lines(docs).collect())] == brute(rows)
    rows_made, pairs = paired[-1]
    assert rows_made == pairs > 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs, removed="n").columns == ["doc_id", "text", "n"]
    assert line_dedup.drop_repeated_lines(docs).count() == 0


def test_long_lines_of_few_words_go_as_exact_copies(spark):
    chinese, thai = "河边的花园里有一扇很旧的窗户，每天早上都有人来写信。", "ในสวนริมแม่น้ำมีหน้าต่างเก่าบานหนึ่งและทุกเช้าจะมีคนมาเขียนจดหมาย"
    song, address = "la " * 40 + "lo", "https://example.org/" + "letters/" * 10
    short = ["目录", "Introduction", "-" * 80, "", "Kind regards, Example"]
    text = "\n".join([chinese, thai, song, address, *short])
    docs = spark.createDataFrame([(1, text), (2, text), (3, song + " la")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: text, 2: "\n".join(short), 3: song + " la"}


def test_lines_stay_right_when_the_number_of_cores_changes(spark, tmp_path):
    rows = [(i, f"line {i} of text number {i} only\nthe very same line in many documents") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(24).write.parquet(f"{tmp_path}/docs")
    found = line_dedup.drop_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
        texts = {r.doc_id: r.text for r in found.select("*").collect()}
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert texts == {i: text if i == 0 else text.split("\n")[0] for i, text in rows}


def test_removed_lines_are_not_sent_whole_to_every_task(spark):
    docs = spark.createDataFrame([(i, "the very same line in many documents") for i in range(3)], "doc_id long, text string")
    plan = line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
