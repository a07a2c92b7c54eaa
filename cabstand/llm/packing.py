"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream. Dynamic programming chooses the cut points that minimize padding plus
penalties: cuts between documents are free, cuts between sentences cost a little, and cuts inside a sentence cost more.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, RaggedArray, rebatch_by_size, concat_ranges
from cabstand.llm.ordering import partition_by_doc_id
from cabstand.llm.tokens import library_encoder
from cabstand.shipping import ship_package

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SENTENCE_MARKS = list(b".!?")
_CLOSING_MARKS = list(b"\"')]")
_TRUNCATIONS_PER_WINDOW = 64


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalties for splitting a document, measured in padding tokens."""

    window: int = 2048
    between_sentences: int = 16
    inside_sentence: int = 96

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 <= self.between_sentences <= self.inside_sentence:
            raise ValueError(
                "the window must be positive, and a cut inside a sentence must cost most"
            )


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the stream into sequences. Returns one row per piece.

    A piece holds ``length`` packed token ``ids`` from position ``start`` of document ``doc_id``, whose total length is
    ``doc_tokens``. It begins at ``offset`` in sequence ``sequence_id``. Sequence ids increase with ``doc_id``, with
    gaps between blocks; ids and cuts are independent of the input partitioning. The text is shuffled once, into blocks
    of about ``block_bytes``, and the cuts are optimal within each batch of a block (roughly 700 sequences).

    Null or empty text produces only ``end_id``, and long texts span multiple sequences. Duplicate rows are all packed,
    with equal ids ordered by text hash and null ids last. Other columns are dropped. Empty input produces no pieces.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def pack_block(batches: Batches) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in rebatch_by_size(batches, "text"):
            tokens, sentence_ends = _tokenise(
                RaggedArray.of_bytes(batch["text"]), tokenizer_json, end_id
            )
            positions, penalties = find_candidate_cuts(
                tokens.offsets, sentence_ends, costs
            )
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), penalties.tolist(), costs.window)
            )
            yield _build_pieces(
                batch["doc_id"],
                tokens,
                cuts,
                (batch["block"][0].as_py() << 32) + n_sequences,
            )
            n_sequences += len(cuts) - 1

    ship_package(docs.sparkSession)
    return partition_by_doc_id(docs, block_bytes).mapInArrow(pack_block, _PIECE_SCHEMA)


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` for attention masks, and packed ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, which forms its own batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(
        token_ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        padded_ids.alias("ids"),
    )


def find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions, in ascending order and at most one window apart, with their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = costs.between_sentences
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    # Moving a shorter sentence to the next sequence costs less than splitting it.
    is_long = lengths > min(
        costs.window, costs.inside_sentence - costs.between_sentences
    )
    step = max(1, costs.window // _TRUNCATIONS_PER_WINDOW)
    cut_counts = (lengths[is_long] - 1) // step
    penalties[
        np.repeat(boundaries[:-1][is_long], cut_counts)
        + step * concat_ranges(1, cut_counts)
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cut positions, including the first and last, that minimize padding plus penalties.

    A sequence from ``i`` to ``j`` needs ``window - positions[j] + positions[i]`` padding tokens. The best start for any
    ``j`` is therefore the one within the window with the lowest cost plus position, which a monotonic queue keeps at
    its front. Ties go to the later start.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        key, _, predecessors[index] = queue[0]
        key += window + penalties[index]
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _tokenise(
    texts: RaggedArray, tokenizer_json: str, end_id: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each document's token ids and the stream positions where a sentence or line ends."""
    byte_offsets, fragments = library_encoder(tokenizer_json).encode_fragments(texts)
    token_ids = RaggedArray(
        fragments.values,
        fragments.offsets[np.searchsorted(byte_offsets, texts.offsets)],
    )
    second_last_byte, last_byte, next_byte = (
        texts.values.take(byte_offsets[1:-1] + shift, mode="clip")
        for shift in (-2, -1, 0)
    )
    is_sentence_end = np.isin(last_byte, _SENTENCE_MARKS) | np.isin(
        last_byte, _CLOSING_MARKS
    ) & np.isin(second_last_byte, _SENTENCE_MARKS)
    sentence_ends = fragments.offsets[1:-1][is_sentence_end | (next_byte == ord("\n"))]
    # Shift each position by the number of end tokens inserted before it.
    return token_ids.appended(end_id), sentence_ends + np.searchsorted(
        token_ids.offsets[1:], sentence_ends, side="right"
    )


def _build_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    pieces = RaggedArray(tokens.values, np.union1d(tokens.offsets, cuts))
    starts = pieces.offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(boundaries, starts, side="right") - 1
        for boundaries in (tokens.offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - tokens.offsets[doc_idx],
            "length": pieces.lengths,
            "doc_tokens": tokens.lengths[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": pieces.to_bytes(),
        }
    )
