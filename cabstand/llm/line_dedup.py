"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Two lines within ``k`` edits become equal when at most ``k`` symbols are deleted from each (Bocek, Hunt and Stiller,
2007). Each line emits its hashed deletion variants as join keys, and the resulting candidate pairs are verified by
edit distance. Three optimizations reduce the cost without losing recall:

- exact duplicates are first reduced to their earliest occurrence, on both sides of the shuffle;
- a line emits variants only if it shares one of its ``k + 1`` segments with another line, as near duplicates must;
- a line is paired only with the earliest line for each variant and deletion position, rather than with every match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, islice, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    Batches,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    hash_words,
)
from cabstand.llm.frames import (
    WORD,
    digest,
    evaluate_once,
    hidden,
    id_sort_key,
    join_summary,
    restore_columns,
    store,
    materialize_with_ids,
    text_or_empty,
)
from cabstand.operators.ranking import first_per_group
from cabstand.shipping import ship_package

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_VARIANT_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Defines near duplicates as lines within ``max_edits`` insertions, deletions or substitutions of a ``unit``.

    Lines with fewer than ``min_length`` units match only if their units are equal, because a single edit changes their
    meaning. Whitespace is not part of a word. A line of ``n`` units has about ``n ** max_edits`` variants, so values
    above 1 are best suited to short lines.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 6

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_length
        ):
            raise ValueError(
                "the unit must be 'word' or 'character', and max_edits from 0 to below min_length"
            )

    def symbols(self, lines: pa.Array) -> RaggedArray:
        """Return the hashed words or characters of each line."""
        if self.unit == "word":
            return hash_words(RaggedArray.of_bytes(lines))
        texts = lines.to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return RaggedArray(
            mix64(code_points.astype(np.uint64) + 1),
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64)),
        )

    def holds(self, left: str, right: str) -> bool:
        units = [
            line.encode().split() if self.unit == "word" else line
            for line in (left, right)
        ]
        return within_edit_distance(
            *units, self.max_edits if min(map(len, units)) >= self.min_length else 0
        )


def remove_duplicate_lines(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each row's ``text``, adding ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. An earlier line counts as a
    match even if it is itself removed. Blank lines and null texts are preserved. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by hash. Other columns
    pass through, but existing ``n_lines`` and ``n_removed`` are overwritten. Empty input returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    doc_key = F.struct(
        id_sort_key().alias("id"), F.xxhash64("doc_id", "text").alias("tie")
    ).alias("doc")
    texts = docs.select(doc_key, text_or_empty().alias("text"))
    distinct_lines = materialize_with_ids(
        _first_occurrences(texts, config), "line", "lines"
    )
    candidates = store(
        _with_text(_find_candidate_lines(distinct_lines), texts), "suspect-lines"
    )
    duplicates = store(_find_near_duplicates(candidates, config), "repeated-lines")
    retained_lines = (
        distinct_lines.join(duplicates, "line", "left_anti")
        .groupBy("doc")
        .agg(F.collect_list("number").alias("numbers"))
    )

    df = docs.select(doc_key, F.col("text").cast("string"), *hidden(docs)).join(
        retained_lines, "doc", "left"
    )
    df = evaluate_once(df, lines=F.split("text", "\n"))
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, idx: F.when(~line.rlike(WORD), idx))
    )
    df = evaluate_once(
        df,
        staying=F.sort_array(F.concat(blank_indices, F.coalesce("numbers", F.array()))),
    )
    text = F.array_join(F.transform("staying", lambda idx: F.col("lines")[idx]), "\n")
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "staying")
    )
    return df.select(
        restore_columns(
            docs, text=text, n_lines=n_lines, n_removed=n_lines - n_retained
        )
    )


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the sequence length."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_idx = next(
        (idx for idx, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_idx is None or not max_edits:
        return mismatch_idx is None
    return any(
        within_edit_distance(
            left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _first_occurrences(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``doc``, line ``number`` and ``segments`` for the first occurrence of each distinct non-blank line."""

    def add_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            segments = _segment_keys(config.symbols(batch["text"]), config)
            yield batch.drop_columns("text").append_column(
                "segments", segments.to_lists()
            )

    lines = evaluate_once(texts, lines=F.split("text", "\n"))
    lines = lines.select("doc", F.posexplode("lines").alias("number", "text")).where(
        F.col("text").rlike(WORD)
    )
    lines = lines.select(
        "doc.*", "number", digest(F.col("text")).alias("digest"), "text"
    )
    lines = lines.mapInArrow(
        add_segments,
        "id bigint, tie bigint, number int, digest binary, segments array<bigint>",
    )
    distinct_lines = first_per_group(lines, ["digest"], ["id", "tie", "number"])
    return distinct_lines.select(
        F.struct("id", "tie").alias("doc"), "number", "segments"
    )


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select("line", F.explode("segments").alias("key"))
    shared_segments = join_summary(
        segments, segments.groupBy("key").count().where("count > 1"), "key", "left_semi"
    )
    return store(
        distinct_lines.drop("segments").join(shared_segments, "line", "left_semi"),
        "suspect-places",
    )


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per ``line`` with its corpus position (``place``) and ``text``, even for duplicated documents."""
    lines_by_doc = lines.groupBy("doc").agg(
        F.collect_list(F.struct("line", "number")).alias("wanted")
    )
    matched_docs = evaluate_once(
        texts.join(lines_by_doc, "doc"), lines=F.split("text", "\n")
    )
    lines_with_text = F.transform(
        "wanted", lambda line: line.withField("text", F.col("lines")[line["number"]])
    )
    matched_docs = first_per_group(
        matched_docs.select("doc", lines_with_text.alias("found")), ["doc"], ["doc"]
    )
    return matched_docs.select("doc", F.inline("found")).select(
        "line", F.struct("doc.*", "number").alias("place"), "text"
    )


def _find_near_duplicates(lines: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each ``line`` that is a near duplicate of an earlier one, using a deletion-neighbourhood join."""
    gap_cols = [f"gap_{idx}" for idx in range(config.max_edits)]

    def emit_variants(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            for rows, keys, gap_positions in _iter_deletion_variants(
                config.symbols(batch["text"]), config
            ):
                null_padding = [pa.nulls(len(rows), pa.int64())] * (
                    len(gap_cols) - len(gap_positions)
                )
                yield pa.record_batch(
                    [batch["line"].take(rows), keys, *gap_positions, *null_padding],
                    ["line", "key", *gap_cols],
                )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(config.holds, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    schema = ", ".join(f"{name} bigint" for name in ("line", "key", *gap_cols))
    variants = lines.select("line", "text").mapInArrow(emit_variants, schema)
    shared_keys = (
        variants.groupBy("key")
        .agg((F.min("line") < F.max("line")).alias("shared"))
        .where("shared")
    )
    variants = join_summary(variants, shared_keys, "key", "left_semi")
    variants = store(variants.join(lines.drop("text"), "line"), "shared-variants")

    index_variants = variants.withColumn(
        "meeting", F.explode(_variant_join_keys(gap_cols, as_earlier=True))
    )
    earliest = index_variants.groupBy("key", "meeting").agg(
        F.min(F.struct("place", "line")).alias("earliest")
    )
    probe_variants = variants.withColumn(
        "meeting", F.explode(_variant_join_keys(gap_cols, as_earlier=False))
    )
    pairs = join_summary(probe_variants, earliest, ["key", "meeting"]).where(
        "earliest.place < place"
    )
    pairs = pairs.select("line", F.col("earliest.line").alias("earlier")).distinct()
    texts = lines.select("line", "text")
    pairs = pairs.join(texts, "line").join(
        texts.toDF("earlier", "earlier_text"), "earlier"
    )
    return (
        evaluate_once(pairs, close=is_near_duplicate("text", "earlier_text"))
        .where("close")
        .select("line")
    )


def _variant_join_keys(gap_cols: Sequence[str], as_earlier: bool) -> Column:
    """Build join keys that match equal variants only when their deletions keep the lines within the edit limit.

    Deleting ``a`` symbols from one line and ``b`` from the other costs ``a + b`` edits, minus one for each shared gap,
    where a substitution suffices. Each key therefore encodes both deletion counts and the gaps that must be shared.
    """
    max_edits, join_keys = len(gap_cols), None
    for n_deleted in range(max_edits + 1):
        key_exprs = (
            F.xxhash64(
                *map(
                    F.lit,
                    (
                        (n_deleted, n_other_deleted)
                        if as_earlier
                        else (n_other_deleted, n_deleted)
                    ),
                ),
                *shared_gaps,
            )
            for n_other_deleted in range(max_edits + 1)
            for shared_gaps in combinations(
                gap_cols[:n_deleted], max(0, n_deleted + n_other_deleted - max_edits)
            )
        )
        join_keys = (
            F.when(F.isnotnull(gap_cols[n_deleted - 1]), F.array(*key_exprs)).otherwise(
                join_keys
            )
            if n_deleted
            else F.array(*key_exprs)
        )
    return join_keys


class _PolynomialHash:
    """Polynomial prefix sums for hashing any slice of a line, at any shift, in constant time."""

    def __init__(self, symbols: RaggedArray):
        self._starts = symbols.offsets
        max_length = symbols.lengths.max(initial=0)
        powers, self._inverse_powers = (
            np.cumprod(np.full(max_length + 1, base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        positions = np.arange(len(symbols.values)) - np.repeat(
            symbols.offsets[:-1], symbols.lengths
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(symbols.values * powers[positions])]
        )

    def stretch(
        self,
        rows: np.ndarray,
        start: np.ndarray | int,
        end: np.ndarray | int,
        shift: np.ndarray | int,
    ):
        """Hash the symbols in ``[start, end)`` as if they were shifted left by ``shift`` positions."""
        row_offsets = self._starts[rows]
        return (
            self._sums[row_offsets + end] - self._sums[row_offsets + start]
        ) * self._inverse_powers[shift]


def _segment_keys(symbols: RaggedArray, config: NearDuplicateConfig) -> RaggedArray:
    """Compute blocking keys such that near-duplicate lines share at least one (Li, Deng, Wang and Feng, 2011).

    The shorter line is split into ``k + 1`` segments. At least one is unedited, and is shifted by at most the number of
    preceding segments relative to the start, and the number of following segments relative to the end. A line below
    ``min_length`` gets a single key covering all its units.
    """
    max_edits = config.max_edits
    hasher = _PolynomialHash(symbols)
    is_long = symbols.lengths >= config.min_length
    long_rows, keys = np.flatnonzero(is_long), []
    lengths = symbols.lengths[long_rows]
    for length_diff, segment, shift in product(
        range(max_edits + 1), range(max_edits + 1), range(-max_edits, max_edits + 1)
    ):
        if abs(shift) <= segment and abs(shift - length_diff) <= max_edits - segment:
            shorter_lengths = lengths - length_diff
            start, end = (
                np.clip(shorter_lengths * idx // (max_edits + 1) + shift, 0, lengths)
                for idx in (segment, segment + 1)
            )
            segment_hashes = mix64(hasher.stretch(long_rows, start, end, start)).view(
                np.int64
            )
            keys.append(segment_hashes + shorter_lengths * (max_edits + 1) + segment)
    key_counts = np.where(is_long, len(keys), 1)
    short_rows = np.flatnonzero(~is_long)
    values = np.empty(key_counts.sum(), np.int64)
    long_mask = np.repeat(is_long, key_counts)
    values[long_mask] = np.column_stack(keys).ravel()
    values[~long_mask] = hasher.stretch(
        short_rows, 0, symbols.lengths[short_rows], 0
    ).view(np.int64)
    return RaggedArray(values, lengths_to_offsets(key_counts))


def _iter_deletion_variants(
    symbols: RaggedArray, config: NearDuplicateConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield batches of row indices, hashes and gap positions for all variants with up to ``max_edits`` deletions.

    A short line's only variant is the line itself. Its hash is remixed so it does not match a long line's variants.
    """
    hasher = _PolynomialHash(symbols)
    lengths = symbols.lengths
    all_rows = np.arange(len(symbols))
    line_hashes = hasher.stretch(all_rows, 0, lengths, 0)
    is_long = lengths >= config.min_length
    yield all_rows, np.where(is_long, line_hashes, mix64(line_hashes)).view(
        np.int64
    ), []
    for length, n_deleted in product(
        np.unique(lengths[is_long]).tolist(), range(1, config.max_edits + 1)
    ):
        same_length_rows = np.flatnonzero(lengths == length)
        deletion_sets = combinations(range(length), n_deleted)
        while chunk := list(
            chain.from_iterable(
                islice(deletion_sets, _VARIANT_BATCH_SIZE // len(same_length_rows) + 1)
            )
        ):
            deleted_positions = np.tile(
                np.reshape(chunk, (-1, n_deleted)).T, len(same_length_rows)
            )
            rows = np.repeat(same_length_rows, len(chunk) // n_deleted)
            spans = enumerate(
                zip([0, *(deleted_positions + 1)], [*deleted_positions, length])
            )
            keys = sum(
                hasher.stretch(rows, start, end, shift) for shift, (start, end) in spans
            )
            yield rows, keys.view(np.int64), [
                positions - shift for shift, positions in enumerate(deleted_positions)
            ]
