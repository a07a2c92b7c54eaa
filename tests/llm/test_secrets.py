"""All keys, tokens and passwords in this file are fake test values."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from cabstand.llm import queries, secrets
from cabstand.llm.secret_rules import BASE_RULES, FORMAT_RULES
from cabstand.llm.secrets import SecretLedger
from cabstand.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, written_plans

# Fake credentials, one per format.
EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
    "session_access": "ASIA" + "Z" * 16,
    "named_key": "AccountKey=" + "Z" * 20,
    "authorization": "Bearer " + "Z9" * 10,
    "url_password": "://user:madeup",
    "web_token": "eyJ" + "Z" * 10 + ".eyJ" + "Z" * 10 + ".ZZ",
    "github": "ghp_" + "Z" * 36,
    "gitlab": "glpat-" + "Z" * 20,
    "slack": "xoxb-" + "Z" * 12,
    "slack_webhook": "hooks.slack.com/services/" + "Z" * 24,
    "stripe": "sk_test_" + "Z" * 16,
    "google": "AIza" + "Z" * 35,
    "sendgrid": "SG." + "Z" * 22 + "." + "Z" * 43,
    "npm": "npm_" + "Z" * 36,
    "pypi": "pypi-AgE" + "Z" * 50,
}


def reference_base_spans(text):
    """Return the expected spans for the base rules, matching first and then filtering by minimum length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(row):
    return [(finding.kind, finding.start, finding.end) for finding in row.findings]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_scan_matches_reference_on_edge_cases_and_random_fragments(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "AKIA",
        "Z" * 8,
        "0af" * 4,
        ": ",
        *"=\"' \n🙂é",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(300)
    ] + make_edge_case_rows()
    rows += [(500, "token=token: abcdefg"), (501, "🙂 token=abcdef " * 30_000)]
    docs = with_conflicting_columns(documents(spark, rows))
    result = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(docs)
    assert result.columns == docs.columns
    assert Counter((row.doc_id, *spans_of(row)) for row in result.collect()) == Counter(
        (doc_id, *reference_base_spans(text)) for doc_id, text in rows
    )


def test_detects_exact_span_for_every_format(spark, ledger):
    assert set(EXAMPLES) == {rule.kind for rule in FORMAT_RULES}
    result = ledger.scan(
        documents(
            spark, [(n, f"see {text}@host") for n, text in enumerate(EXAMPLES.values())]
        )
    )
    expected = [[(kind, 4, 4 + len(text))] for kind, text in EXAMPLES.items()]
    assert list(map(spans_of, result.sort("doc_id").collect())) == expected


@pytest.mark.parametrize("broadcast_limit", [100, -1])
def test_scans_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(secrets, "_MAX_BROADCAST_BLOBS", broadcast_limit)

    def scan(history, rules):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        result = ledger.scan(
            create_local_df(
                spark, history, {"path": "string", "commit": "int", "text": "string"}
            )
        )
        rule_counts = sorted(
            len(rules) for rules, in collect_sorted_rows(ledger.entries(), "rules")
        )
        return {
            (row.path, row.commit): spans_of(row)
            for row in result.collect()
            if row.findings
        }, rule_counts

    spans = [("assign", 0, 15)]
    history = [
        ("a", 1, "password=madeup"),
        ("a", 2, "fixed"),
        ("copy", 2, "password=madeup"),
    ]
    assert scan(history, BASE_RULES) == ({("a", 1): spans, ("copy", 2): spans}, [3, 3])
    history += [("a", 3, "password=madeup"), ("b", 3, "new")]
    assert scan(history, BASE_RULES) == (
        {("a", 1): spans, ("copy", 2): spans, ("a", 3): spans},
        [3, 3, 3],
    )
    stricter_rules = (replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:])
    assert scan(history, stricter_rules) == ({}, [1, 1, 1, 3, 3, 3])


def test_redaction_masks_only_secrets(spark, ledger):
    rows = [
        (1, f'é🙂 token = "{"0a" * 20}" and AKIA{"Z" * 16}{"f" * 24} end'),
        (2, None),
        (3, "nothing here"),
        (3, "nothing here"),
        (4, "f" * 24),
        (5, "🙂\n secret: madeup, " * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = ledger.redact(docs, "[X]")
    assert redacted.columns == docs.columns
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (1, 'é🙂 token = "[X]" and [X] end'),
        *rows[1:4],
        (4, "[X]"),
        (5, "🙂\n secret: [X], " * 20_000),
    ]


def test_query_plans_contain_no_python_udfs(spark, ledger):
    with written_plans() as plans:
        ledger.redact(documents(spark, [(1, "password=madeup")])).write.mode(
            "overwrite"
        ).format("noop").save()
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_empty_input_returns_no_rows(spark, ledger):
    assert ledger.scan(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample(spark):
    def build_expected_row(doc_id, text):
        spans = reference_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = sorted(build_expected_row(*row) for row in load_sample_rows("sf0.01"))
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.secret_spans(spark, get_data_folder("sf0.01")))
        == expected
    )
