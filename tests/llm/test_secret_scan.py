"""Test secret scanning against a Python regex reference. All credentials are fake."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from barlake.llm import queries
from barlake.llm.corpus import read_table
from barlake.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents
from tests.support import rows, get_sample_data_dir, list_data_files

VERSIONS_SCHEMA = "path string, version int, text string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_spans_match_reference_on_edge_cases_and_random_near_misses(spark, ledger):
    rng = Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "Secret",
        "AKIA",
        "0123456789",
        "abcdef" * 3,
        "😀",
    ]
    fragments += [*"==::'\" \n", " = ", "token="]
    records = [(n, "".join(rng.choices(fragments, k=60))) for n in range(200)]
    records += [*EDGE_CASE_DOCUMENTS, (None, f"{LONG_TEXT} passwd: {'0' * 32}")]
    actual = ledger.scan(documents(spark, records), ["doc_id"], BASE_RULES).collect()
    assert {finding.kind for row in actual for finding in row.findings} == {
        "assign",
        "access",
        "hex",
    }
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.findings))) for row in actual
    ) == Counter((doc_id, reference_secret_spans(text)) for doc_id, text in records)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, ledger):
    text = f"😀 Token = '{'a' * 32}' password=1234567"
    (row,) = ledger.scan(documents(spark, [("a", 1, text)], VERSIONS_SCHEMA)).collect()
    assert list(map(tuple, row.findings)) == [("assign", 2, 43), ("hex", 11, 43)]


def test_detects_additional_secret_formats(spark, ledger):
    secrets = {
        "private_key": "\n".join(
            f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
        ),
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "bearer": "y" * 24,
        "url_password": "made-up",
        "github_token": "ghp_" + "z" * 36,
        "slack_token": "xoxb-" + "0" * 12,
    }
    text = "{} {} Bearer {} ftp://user:{}@example.com {} {}".format(*secrets.values())
    (row,) = ledger.scan(documents(spark, [("a", 1, text)], VERSIONS_SCHEMA)).collect()
    assert {kind: text[start:end] for kind, start, end in row.findings} == secrets


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    secret_text = "token=12345678 pin 1234"
    pin_rule = SecretRule("pin", r"pin (\d+)", group=1)
    history = [("a", 1, secret_text), ("a", 2, "clean"), ("b", 1, secret_text)]

    def scan_history(*extra_rules):
        scan_df = ledger.scan(
            documents(spark, history, VERSIONS_SCHEMA),
            rules=[*BASE_RULES, *extra_rules],
        )
        kinds = [
            [finding.kind for finding in row[2]]
            for row in rows(scan_df, "path", "version", "findings")
        ]
        return kinds, sorted(len(entry.rules) for entry in ledger.entries().collect())

    assert scan_history() == ([["assign"], [], ["assign"]], [3, 3])
    initial_files = list_data_files(ledger.path)
    history.append(("c", 1, secret_text))
    assert scan_history() == ([["assign"], [], ["assign"], ["assign"]], [3, 3])
    assert list_data_files(ledger.path) == initial_files

    history[1:] = [("d", 1, "pin 12")]
    assert scan_history(pin_rule) == ([["assign", "pin"], ["pin"]], [1, 3, 3, 4])
    stricter_rule = SecretRule("pin", pin_rule.pattern, group=1, min_length=4)
    assert scan_history(stricter_rule) == ([["assign", "pin"], []], [1, 1, 1, 3, 3, 4])


def test_empty_table(spark, ledger):
    assert ledger.scan(documents(spark, [], VERSIONS_SCHEMA)).isEmpty()


def test_query_matches_reference_on_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_secret_spans(text)
        )
        counts = (spans.count(kind) for kind, *_ in BASE)
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert any(row[-1] for row in expected)
    assert rows(queries.secret_scan(spark, data_dir)) == expected
