"""Build the sparse text-by-shingle incidence matrix, pruned to the entries a similarity join needs.

A shingle that occurs in only one text contributes to no overlap, and a text with too many unique shingles cannot reach
the threshold. To find them, rows are partitioned into blocks that request document frequencies from hash buckets of
columns. Requests are pre-aggregated to five bytes per distinct shingle in a block. This limits skew: a passage shared
by a third of the corpus adds only one entry per block to its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    ROW_BYTES,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    hash_words,
)
from cabstand.llm.frames import digest, store, materialize_with_ids, select_texts
from cabstand.shipping import ship_package

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2
_QUESTIONS = "bucket bigint, block bigint, marks binary, counts binary"
_ANSWERS = "block bigint, bucket bigint, levels binary"
_ROWS = "digest binary, first_id bigint, size bigint, columns binary, prefix array<bigint>, short_prefix bigint"


def incidence_matrix(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: each document's ``doc_id`` and text ``digest``, and the incidence matrix.

    The matrix has one row per distinct text, with a row id ``row``, the ``digest``, the minimum document id
    ``first_id``, and the ``size`` of its shingle set. If a row can reach the threshold with another row, ``columns``
    holds its shared shingles as packed 64-bit hashes, and ``prefix`` holds enough of the rarest ones that any two
    similar rows have one in common. Otherwise both are empty. The smaller row of a pair needs a higher overlap ratio,
    so the common shingle is among its first ``short_prefix`` entries.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs).withColumn("digest", digest(F.col("text")))
    members = store(
        texts.select(
            "doc_id", "digest", (F.octet_length("text") + ROW_BYTES).alias("bytes")
        ),
        "members",
    )
    total_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = total_bytes // _BLOCK_BYTES + 1
    layout = _Layout(width, threshold, num_blocks // _BLOCKS_PER_BUCKET + 1)

    # Exact duplicates are distributed across all blocks; only the one with the minimum id is processed.
    block = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(num_blocks)).alias("block")
    first_docs = (
        members.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(block, "digest", "doc_id")
    )
    by_block = _thinned(texts, members).select(block, "digest", "text").groupBy("block")
    requests = by_block.cogroup(first_docs.groupBy("block")).applyInArrow(
        lambda a, b: layout.ask(a, b), _QUESTIONS
    )
    frequencies = requests.groupBy("bucket").applyInArrow(
        _compute_shingle_frequencies, _ANSWERS
    )
    block_metadata = first_docs.unionByName(
        frequencies, allowMissingColumns=True
    ).groupBy("block")
    rows = by_block.cogroup(block_metadata).applyInArrow(
        lambda a, b: layout.useful_rows(a, b), _ROWS
    )
    return members.drop("bytes"), materialize_with_ids(rows, "row", "incidence")


def hash_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Hash every ``width``-word shingle after ASCII lowercasing. A shorter text with any words yields one shingle."""
    words = hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    padded = words.appended(0, width - 1)
    hashes = np.zeros(max(0, len(padded.values) - width + 1), np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded.values[shift : shift + len(hashes)])
    return RaggedArray(
        hashes[concat_ranges(padded.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def _thinned(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate texts that would overflow a block, since duplicates with the same or a null id hash to one block."""
    dup_bytes = members.groupBy("doc_id", "digest").agg(
        (F.sum("bytes") - F.max("bytes")).alias("excess")
    )
    skewed = store(
        dup_bytes.where(F.col("excess") > _BLOCK_BYTES).select("digest"),
        "crowded-texts",
    )
    if skewed.isEmpty():
        return texts
    return texts.join(skewed, "digest", "left_anti").unionByName(
        texts.join(skewed, "digest", "left_semi").distinct()
    )


@dataclass(frozen=True)
class _Layout:
    width: int
    threshold: Fraction
    buckets: int

    def ask(self, texts: pa.Table, first_docs: pa.Table) -> pa.Table:
        """Build a block's frequency request per bucket: the low 32 bits and row count of each distinct shingle hash."""
        shingles, _, columns = self._entries(texts, first_docs)
        counts = np.minimum(np.bincount(columns), 255).astype(np.uint8)
        buckets = ((shingles >> 32) * self.buckets >> 32).astype(np.int64)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "block": np.full(len(offsets) - 1, texts["block"][0].as_py()),
                "marks": RaggedArray(shingles.astype("<u4"), offsets).to_bytes(),
                "counts": RaggedArray(counts, offsets).to_bytes(),
            }
        )

    def useful_rows(self, texts: pa.Table, block_metadata: pa.Table) -> pa.Table:
        """Build a block's pruned matrix rows. Shingles are rehashed, which is cheaper than persisting them."""
        first_docs = block_metadata.filter(pc.is_valid(block_metadata["digest"]))
        frequencies = block_metadata.filter(
            pc.is_valid(block_metadata["bucket"])
        ).sort_by("bucket")
        shingles, rows, columns = self._entries(texts, first_docs)
        log_freqs = RaggedArray.of_bytes(frequencies["levels"]).values[columns]
        sizes, num_shared = (
            np.bincount(row_ids, minlength=len(first_docs))
            for row_ids in (rows, rows[log_freqs > 0])
        )
        min_overlap, min_overlap_if_smaller = (
            -(-sizes * ratio.numerator // ratio.denominator)
            for ratio in (self.threshold, 2 * self.threshold / (1 + self.threshold))
        )
        is_candidate = (sizes > 0) & (num_shared >= min_overlap)
        entry_indices = np.flatnonzero((log_freqs > 0) & is_candidate[rows])
        sorted_indices = entry_indices[
            np.argsort(
                rows[entry_indices] << 8 | log_freqs[entry_indices], kind="stable"
            )
        ]
        matrix = RaggedArray(
            shingles[columns[sorted_indices]].view(np.int64),
            lengths_to_offsets(num_shared * is_candidate),
        )
        prefix_lengths = (num_shared - min_overlap + 1) * is_candidate
        prefixes = RaggedArray(
            matrix.values[concat_ranges(matrix.offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )
        return pa.table(
            {
                "digest": first_docs["digest"],
                "first_id": first_docs["doc_id"],
                "size": sizes,
                "columns": matrix.to_bytes(),
                "prefix": prefixes.to_lists(),
                "short_prefix": num_shared - min_overlap_if_smaller + 1,
            }
        )

    def _entries(
        self, texts: pa.Table, first_docs: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and each entry's row and column index, in row-major order."""
        distinct_texts = texts["text"].take(
            pc.index_in(first_docs["digest"], value_set=texts["digest"])
        )
        hashes = hash_shingles(distinct_texts, self.width)
        shingles, columns = np.unique(hashes.values, return_inverse=True)
        entries = np.sort(hashes.owners << 32 | columns)
        entries = entries[run_offsets(entries)[:-1]]
        return shingles, entries >> 32, entries & 0xFFFFFFFF


def _compute_shingle_frequencies(questions: pa.Table) -> pa.Table:
    """Compute each shingle's log-scaled document frequency, where 0 means it occurs in only one text.

    Collisions on the truncated hash overestimate frequency, which at worst retains an entry that could be pruned.
    """
    fingerprints = RaggedArray.of_bytes(questions["marks"], "<u4")
    _, columns = np.unique(fingerprints.values, return_inverse=True)
    doc_freqs = np.bincount(columns, RaggedArray.of_bytes(questions["counts"]).values)
    log_freqs = np.minimum(np.ceil(4 * np.log2(doc_freqs)), 255).astype(np.uint8)
    freqs_by_block = RaggedArray(log_freqs[columns], fingerprints.offsets)
    return questions.select(["block", "bucket"]).append_column(
        "levels", freqs_by_block.to_bytes()
    )
