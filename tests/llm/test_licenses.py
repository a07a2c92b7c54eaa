import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.license_rules import RULES, Rule
from cabstand.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
SCANNER = LicenseScanner()


def get_unsuppressed_labels(text, scanner=SCANNER):
    return [
        detection.label
        for detection in scanner.scan(text.encode())[1]
        if not detection.suppressed
    ]


def reference_phrase_stats(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (pos, tuple(words[pos : pos + length]))
        for length in (2, 3)
        for pos in range(len(words) - length + 1)
    )
    matches = [(pos, PHRASES[ngram]) for pos, ngram in ngrams if ngram in PHRASES]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for rule in RULES:

        @settings(
            max_examples=8,
            database=None,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split(" ")) & set(rule.keywords), rule

        assert_contains_keyword()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Affero General Public License v3.0 or later", ["agpl-3.0-or-later"]),
        (
            " * GNU General Public License as published by the Free Software Foundation;\n"
            " * either version 2 of the License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        (
            "// SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause",
            ["gpl-2.0", "bsd-3-clause"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("https://creativecommons.org/licenses/by-nc-sa/3.0/", ["cc-by-nc-sa-3.0"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("© 2020. Tous droits réservés.", ["all-rights-reserved"]),
        ("Wir fahren mit dem Zug. Submit license forms to the general public.", []),
        (
            "An Apache helicopter, painted with some artistic license, 2 miles from MIT.",
            [],
        ),
    ],
)
def test_detects_license_notices(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_overlaps_are_resolved_by_containment_then_priority():
    patterns = {
        "inner": "b",
        "first": "c d",
        "second": "a b c",
        "twin": "c d",
        "apart": "e",
    }
    scanner = LicenseScanner(
        [
            Rule(label, "test", ("c",), pattern, 1.0)
            for label, pattern in patterns.items()
        ]
    )
    assert get_unsuppressed_labels("a b c", scanner) == ["second"]
    assert get_unsuppressed_labels("a b c d e", scanner) == ["first", "apart"]
    assert get_unsuppressed_labels("b e", scanner) == []


def test_query_matches_reference_on_sample_and_edge_cases(spark, tmp_path):
    rows = [
        *load_sample_rows(),
        *make_edge_case_rows(),
        (2000, "MIT_license émit license mit\nLICENSE2 mit--License, " * 20_000),
    ]
    rows += [(2001, "Lesser General Public License; Apache License")]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_sorted_rows(queries.license_labels(spark, str(tmp_path)))
    assert Counter(row[:6] for row in result) == Counter(
        (doc_id, *reference_phrase_stats(text)) for doc_id, text in rows
    )
    assert result[-1][5:] == ("apache,gpl", "apache,gpl,lgpl", 0.75)
    assert all(
        (labels == "") == (score == 0) and score <= 1 for *_, labels, score in result
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(with_conflicting_columns(documents(spark, []))).collect() == []
