"""Incremental secret scanning over the full history of a set of files, using only Spark SQL expressions.

Each file version is a blob, content-addressed by its SHA-256. A ledger records which rule versions have been run on
each blob, and their findings. A scan runs only the missing (blob, rule) pairs and joins the findings back to all paths,
so unchanged files, copies and reverts cost a hash and no pattern matching, and editing one rule reruns only that rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.llm.frames import (
    evaluate_once,
    shuffle_cleanup,
    hidden,
    join_summary,
    restore_columns,
    store,
    text_or_empty,
)
from cabstand.llm.secret_rules import RULES, Rule
from cabstand.operators.ranking import first_per_group
from cabstand.sources.files import Folder

_LEDGER = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint, secret: bigint>>"
_CHUNK_CHARS = 4096
# About 25 MB of content hashes.
_MAX_BROADCAST_BLOBS = 500_000


class SecretLedger:
    """An append-only Parquet table of scan results at ``path``. It stores offsets, never the secrets themselves.

    Each row holds both the ``rules`` run on a ``blob`` and their ``findings``, so an interrupted scan leaves no partial
    entries. A (blob, rule) pair recorded by two scans is deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and one per kind")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = tuple(rules)
        self._versions = F.lit([rule.version for rule in rules])

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Return each input row with the ``findings`` in its ``text``, sorted by start offset and then rule order.

        A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the offset of the ``secret``
        itself. Null or empty text has no findings. All other columns, such as path, commit or id, pass through
        unchanged, except one named ``findings``. Duplicate rows are preserved, and empty input gives empty output.
        """
        joined = _join_blob_results(
            file_versions, self._updated_findings(file_versions)
        )
        return joined.select(
            restore_columns(file_versions, findings=F.coalesce("findings", F.array()))
        )

    def redact(self, file_versions: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret in ``text`` with ``mask``. Overlapping or adjacent secrets share one mask.

        Texts without secrets, including nulls, and all other columns are unchanged.
        """
        gaps = _gaps_between_secrets(self._updated_findings(file_versions))
        joined = _join_blob_results(file_versions, gaps, F.col("text").cast("string"))
        return _mask_secrets(joined, mask).select(
            restore_columns(file_versions, text=F.col("text"))
        )

    def update(self, file_versions: DataFrame) -> None:
        """Run each rule once on every blob it has not yet scanned, and append the results to the ledger.

        After the first scan, few blobs are pending. They are then identified by hash alone and their hashes are
        broadcast, which avoids shuffling the text of blobs that were already scanned.
        """
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        scanned = scanned.select(
            "blob", F.array_except(self._versions, "seen").alias("rules")
        )

        def filter_pending(blobs: DataFrame) -> DataFrame:
            unique_blobs = first_per_group(blobs, ["blob"], ["blob"]).join(
                scanned, "blob", "left"
            )
            return unique_blobs.withColumn(
                "rules", F.coalesce("rules", self._versions)
            ).where(F.size("rules") > 0)

        blobs = file_versions.select(_content_hash(), text_or_empty().alias("text"))
        if not self.entries().isEmpty():
            pending_hashes = store(
                filter_pending(blobs.select("blob")).select("blob"), "pending-blobs"
            )
            if pending_hashes.count() <= _MAX_BROADCAST_BLOBS:
                blobs = blobs.join(F.broadcast(pending_hashes), "blob", "left_semi")
        with shuffle_cleanup(self._spark):
            _run_rules(filter_pending(blobs), self._rules).write.mode("append").parquet(
                self._folder.uri
            )

    def entries(self) -> DataFrame:
        self._folder.create()
        return self._spark.read.schema(_LEDGER).parquet(self._folder.uri)

    def _updated_findings(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return the ``findings`` of the current rule versions for each ``blob`` that has any."""
        self.update(file_versions)
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = self.entries().select("blob", F.inline("findings"))
        findings = findings.withColumn(
            "number", F.array_position(self._versions, F.col("rule")).cast("int")
        )
        finding = F.struct(
            F.element_at(kinds, F.col("number")).alias("kind"), "start", "end", "secret"
        )
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "number", finding.alias("finding")))
        )
        return (
            findings.where("number > 0")
            .groupBy("blob")
            .agg(sorted_findings["finding"].alias("findings"))
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _join_blob_results(
    file_versions: DataFrame, blob_results: DataFrame, *columns: Column
) -> DataFrame:
    return join_summary(
        file_versions.select(_content_hash(), *columns, *hidden(file_versions)),
        blob_results,
        "blob",
        "left",
    )


def _run_rules(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build ledger rows for the pending blobs. Every step preserves the partitioning by blob, avoiding a shuffle."""
    matches = F.flatten(F.array(*(_match_rule(rule) for rule in rules)))
    df = pending_blobs.select(
        "blob", "rules", F.posexplode_outer(matches).alias("number", "match")
    )
    # Spark has no function that returns all match offsets, so derive them from a running sum of gap and match lengths.
    running_window = (
        Window.partitionBy("blob", "match.rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    )
    start, secret_start = (
        F.col("end") - F.col(f"match.{name}") for name in ("length", "secret_length")
    )
    finding = F.when(
        F.col("match.counts"),
        F.struct(
            "match.rule", start.alias("start"), "end", secret_start.alias("secret")
        ),
    )
    return df.groupBy("blob").agg(
        F.first("rules").alias("rules"), F.collect_list(finding).alias("findings")
    )


def _match_rule(rule: Rule) -> Column:
    """Return the lengths of each match, its preceding gap and its secret; empty if the rule is not pending."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def measure_match(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.length(part["secret"]).alias("secret_length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    passes_prefilter = (
        reduce(or_, map(text.contains, rule.hints)) if rule.hints else F.lit(True)
    )
    rule_applies = (
        F.array_contains("rules", rule.version)
        & passes_prefilter
        & text.rlike(rule.pattern)
    )
    match_lengths = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), measure_match
    )
    return F.when(rule_applies, match_lengths).otherwise(F.array())


def _gaps_between_secrets(findings: DataFrame) -> DataFrame:
    """Return each blob's ``gaps`` before its merged secret spans, and the offset of the trailing text as ``rest``."""
    preceding_window = (
        Window.partitionBy("blob")
        .orderBy("secret", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.select("blob", F.inline("findings")).withColumn(
        "covered", F.max("end").over(preceding_window)
    )
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("secret").alias("end")
    )
    gaps = F.collect_list(
        F.when(F.isnull("covered") | (F.col("secret") > F.col("covered")), gap)
    )
    return spans.groupBy("blob").agg(
        F.sort_array(gaps).alias("gaps"), F.max("end").alias("rest")
    )


def _mask_secrets(df: DataFrame, mask: str) -> DataFrame:
    """Mask the secrets in ``text``. It is chunked first because every substring call scans from the start."""

    def extract_gap_text(gap: Column) -> Column:
        first_chunk, last_chunk = (
            (gap[bound] / _CHUNK_CHARS).cast("int") for bound in ("start", "end")
        )
        chunk_text = F.array_join(
            F.slice("chunks", first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        start = gap["start"] % _CHUNK_CHARS + 1
        length = gap["end"] - gap["start"]
        return F.substring(chunk_text, start.cast("int"), length.cast("int"))

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    df = evaluate_once(df, chunks=F.when(F.isnotnull("gaps"), chunks))
    trailing_text = F.substr(F.col("text"), (F.col("rest") + 1).cast("int"))
    masked = F.concat(
        F.array_join(F.transform("gaps", extract_gap_text), mask),
        F.lit(mask),
        trailing_text,
    )
    return df.withColumn(
        "text", F.when(F.isnull("gaps"), F.col("text")).otherwise(masked)
    )
