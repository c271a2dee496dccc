import re

from lotflow.llm import quality_rules as rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_measurements_match_a_plain_count():
    texts = [None, "", " \n\x0b", "a", "a a a", "a a a a", "é è | x y <b> a b c d a b c\na b\na b\n\n",
             "x y z x y z\x0cx y", "one two three\n" * 5]
    for text in texts:
        assert rules.measure_text(text)[:5] == brute(text), text


def test_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(60))
    # Made-up junk, each kind for one rule.
    rows = [(1, good, "x"), (2, "short text", "x"), (3, "spam " * 80, "x"), (4, good.replace(" ", "*** "), "x"),
            (5, None, "x"), (None, good, "x"), (1, good, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, m string")
    ledger = rules.ledger(docs).collect()
    names = list(rules.RULES)
    failed = {(r.doc_id, tuple(n for i, n in enumerate(names) if r.failure_bits >> i & 1)) for r in ledger}
    assert failed == {(1, ()), (None, ()), (2, ("few_words",)), (3, ("repeated_words",)), (4, ("symbols",)),
                      (5, ("few_words",))}
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]
    report = {r.rule: (r.failed, r.failed_alone) for r in rules.ablations(rules.ledger(docs), "v1").collect()}
    assert report["few_words"] == (2, 2) and report["symbols"] == (1, 1) and report["shouting"] == (0, 0)
    assert rules.keep_good(docs.limit(0)).count() == 0
