"""License detection using prioritized signature rules. The scan is map-only and reads each text in full.

A single pass over the words finds the keywords present, and only the rules for those keywords are evaluated. A match
contained in another is suppressed, such as "general public license" inside "lesser general public license". Partial
overlaps are resolved in favour of the rule listed first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.arrays import Batches, rebatch_by_size
from cabstand.llm.frames import select_texts
from cabstand.llm.license_rules import RULES, Rule
from cabstand.shipping import ship_package

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class Detection(NamedTuple):
    """A rule match over the word range ``[start, end)``, marked ``suppressed`` if it lost to an overlapping match."""

    label: str
    kind: str
    start: int
    end: int
    confidence: float
    suppressed: bool


class _Hit(NamedTuple):
    rule: int
    start: int
    end: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections`` (in text order, including suppressed ones) for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty text has no
    words or detections. Duplicate rows and null ids are preserved, and other columns are dropped. Empty input returns
    an empty DataFrame.
    """
    rules = tuple(rules)

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        scanner = _get_scanner(rules)
        for batch in rebatch_by_size(batches, "text"):
            n_words, detections = zip(
                *map(scanner.scan, batch["text"].cast(pa.binary()).to_pylist())
            )
            yield pa.record_batch(
                [batch["doc_id"], list(n_words), list(detections)],
                schema=_RESULT_SCHEMA,
            )

    ship_package(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


class LicenseScanner:
    """Matches text against rules given in priority order, compiled and indexed by keyword."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_idx)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_indices = {
            rule_idx
            for keyword in self._keywords.intersection(words)
            for rule_idx in self._gated[keyword]
        }
        if not rule_indices:
            return len(words), []
        normalized_text = b" %b " % b" ".join(words)
        hits = [
            hit
            for rule_idx in rule_indices
            for hit in self._hits(rule_idx, normalized_text)
        ]
        hits.sort(key=lambda hit: (hit.start, -hit.end, hit.rule))
        selected_hits = _winners(hits, len(words))
        return len(words), [
            self._detection(hit, hit not in selected_hits) for hit in hits
        ]

    def _hits(self, rule_idx: int, normalized_text: bytes) -> Iterator[_Hit]:
        """Yield a rule's matches. Every word is preceded by one space, so counting spaces gives the word offsets."""
        end = byte_offset = 0
        for match in self._patterns[rule_idx].finditer(normalized_text):
            start = end + normalized_text.count(b" ", byte_offset, match.start())
            end = start + match[0].count(b" ")
            byte_offset = match.end()
            yield _Hit(rule_idx, start, end)

    def _detection(self, hit: _Hit, suppressed: bool) -> Detection:
        rule = self._rules[hit.rule]
        return Detection(
            rule.label, rule.kind, hit.start, hit.end, rule.confidence, suppressed
        )


def _winners(hits: list[_Hit], n_words: int) -> set[_Hit]:
    """Select non-overlapping hits. ``hits`` must be sorted by start, then descending length, then rule order."""
    outermost, max_end = [], 0
    for hit in hits:
        if hit.end > max_end:
            outermost.append(hit)
            max_end = hit.end
    selected_hits, covered = set(), bytearray(n_words)
    for hit in sorted(outermost):
        if not any(covered[hit.start : hit.end]):
            selected_hits.add(hit)
            covered[hit.start : hit.end] = b"\1" * (hit.end - hit.start)
    return selected_hits


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> LicenseScanner:
    return LicenseScanner(rules)
