import re

import pytest

from lotflow.llm import secrets
from lotflow.llm.secrets import RULES, Rule

# Made-up credentials, written for these tests only.
ACCESS = "AKIA" + "Q7" * 8
TEXTS = [
    f"key {ACCESS} end, again {ACCESS}X and AKIA12 no",
    'Password = "hunter2!" token: abc secret=abcdef12 api_key=0123456789abcdef01234567',
    "secret = token:abcdefg token=token=abcdefgh",
    "é🙂 passwd:aaaaaa🙂 " + "deadbeef" * 4 + "g" + "abc123" * 3,
    "nothing here", "", None,
    "x" * 50_000 + " token=abcdef" * 3_000,
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY----- ghp_" + "a1B2" * 9,
]
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def searched(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return sorted(found)


@pytest.fixture
def docs(spark):
    rows = [(i, t, b"clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (0, TEXTS[0], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, blob binary")


def test_places_match_a_plain_search_in_every_row(spark, docs, tmp_path):
    found = secrets.find_secrets(docs, f"{tmp_path}/ledger")
    rows = [(r.doc_id, [tuple(f) for f in r.findings]) for r in found.collect()]
    assert len(rows) == len(TEXTS) + 2
    for doc_id, spans in rows:
        assert [f for f in spans if f[3] in PATTERNS] == searched(TEXTS[doc_id or 0])
    kinds = {doc_id: [f[3] for f in spans] for doc_id, spans in rows}
    assert kinds[8] == ["private_key", "github"] and kinds[4] == kinds[5] == kinds[6] == []


def test_each_kind_is_counted_wherever_it_stands(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        kinds = [f[3] for f in searched(TEXTS[row.doc_id or 0])]
        assert [row.n_assign, row.n_access, row.n_hex] == [kinds.count(kind) for kind in PATTERNS]


def test_only_new_texts_and_new_rule_versions_are_scanned(spark, docs, tmp_path, monkeypatch):
    ledger = f"{tmp_path}/ledger"
    one, two = Rule("token", r"token=\w+"), Rule("word", "nothing")

    def scans():
        return sorted((len(r.rules), r.rules[0]) for r in spark.read.parquet(ledger).collect())

    secrets.scan_new(docs.where("doc_id < 3"), ledger, [one])
    assert scans() == [(1, "token/1")] * 3
    secrets.scan_new(docs.where("doc_id < 3"), ledger, [one])
    assert len(scans()) == 3
    for sent in (100, 0):  # with the new texts' addresses sent to every task, and without
        monkeypatch.setattr(secrets, "SENT_ADDRESSES", sent)
        secrets.scan_new(docs.where(f"doc_id < {5 if sent else 7}"), ledger, [one])
    assert len(scans()) == 6  # the empty and the null text are one content
    newer = Rule("token", r"token=\w{7,}", version=2)
    secrets.scan_new(docs, ledger, [newer, two])
    assert scans().count((2, "token/2")) == 8
    found = {r.doc_id: [f.kind for f in r.findings] for r in secrets.find_secrets(docs, ledger, [newer, two]).collect()}
    assert found[2] == ["token"] and found[4] == ["word"] and found[7] == []


def test_an_empty_table_has_no_findings(spark, docs, tmp_path):
    assert secrets.find_secrets(docs.where("false"), f"{tmp_path}/ledger").count() == 0


def test_the_rule_names_differ():
    assert len({r.name for r in RULES}) == len(RULES)
