"""Byte-level BPE tokenization from a ranks file, with a fast path for whole tokens.

Pre-tokens that exactly match a vocabulary entry are looked up with a minimal perfect hash. The rest are merged from
their bytes, lowest rank first, using a heap over a linked list, which takes O(n log n) for a pre-token of any length.
Encoding and decoding are map-only jobs; the vocabulary is serialized in the task closure.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cabstand.llm.arrays import Batches, RaggedArray, rebatch_by_size
from cabstand.llm.frames import select_texts
from cabstand.llm.perfect_hash import PerfectHash
from cabstand.llm.tokens import ID_TYPE, CachedEncoder
from cabstand.shipping import ship_package

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def encode(
    docs_df: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and packed ``ids``. Each ``pattern`` match is encoded separately.

    Each line of ``ranks_file`` holds a base64-encoded token and its rank. There are no special tokens. Every input row
    produces one output row, including duplicates and rows with a null ``doc_id``. Null or empty text produces no
    token ids. Other columns are dropped.
    """
    ranks = Path(ranks_file).read_bytes()
    ship_package(docs_df.sparkSession)
    return select_texts(docs_df).mapInArrow(
        lambda batches: _encode_batches(batches, ranks, pattern), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    The bytes may be invalid UTF-8 if the ids cover only part of a text. Null ids decode to empty bytes. An
    out-of-vocabulary id fails the job.
    """
    ranks = Path(ranks_file).read_bytes()
    ship_package(encoded_df.sparkSession)
    encoded_df = encoded_df.select(F.col("doc_id").cast("bigint"), "ids")
    return encoded_df.mapInArrow(
        lambda batches: _decode_batches(batches, ranks), _DECODED_SCHEMA
    )


def round_trip(
    docs_df: DataFrame, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode each document, so callers can verify that tokenization is lossless.

    Equivalent to :func:`encode` followed by :func:`decode`, but uses one Python worker per task instead of two.
    """
    ranks = Path(ranks_file).read_bytes()
    ship_package(docs_df.sparkSession)
    return select_texts(docs_df).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, ranks, pattern), ranks
        ),
        _DECODED_SCHEMA,
    )


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's merge rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int64)
        self._whole_tokens = PerfectHash(self._tokens)
        self._position_of_id = np.full(self._ids.max() + 2, -1)
        self._position_of_id[self._ids] = np.arange(len(ranks))

    def encode(self, pre_tokens: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids for each pre-token."""
        positions = self._whole_tokens.find(pa.array(pre_tokens, pa.binary()))
        matched_ids = np.where(positions < 0, -1, self._ids[positions]).tolist()
        return (
            self._merge(data) if token_id < 0 else [token_id]
            for data, token_id in zip(pre_tokens, matched_ids)
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        positions = self._position_of_id.take(ids.values, mode="clip")
        if (positions < 0).any():
            raise ValueError(
                f"id {ids.values[positions.argmin()]} is not in the vocabulary"
            )
        tokens = RaggedArray.of_bytes(self._tokens.take(positions))
        return RaggedArray(tokens.values, tokens.offsets[ids.offsets])

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids.

        Segments form a doubly linked list indexed by start offset. On rank ties, the leftmost pair merges first.
        """
        get_rank, size = self._ranks.get, len(data)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            if left and (rank := get_rank(data[prev_start[left] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < size
                and (rank := get_rank(data[left : next_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, left, end, next_start[end]))
        return [
            get_rank(data[start:end])
            for start, end in enumerate(next_start)
            if end >= 0
        ]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _encode_batches(
    batches: Batches, ranks: bytes, pattern: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        ids = _get_encoder(ranks, pattern).encode(RaggedArray.of_bytes(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_bytes()})


def _decode_batches(batches: Batches, ranks: bytes) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "ids"):
        decoded = _get_vocabulary(ranks).decode(
            RaggedArray.of_bytes(batch["ids"], ID_TYPE)
        )
        yield batch.append_column("decoded", decoded.to_bytes())


@lru_cache(maxsize=1)
def _get_vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(ranks))


@lru_cache(maxsize=1)
def _get_encoder(ranks: bytes, pattern: str) -> CachedEncoder:
    # This regex engine classifies letters the same way as tiktoken; Python's engines use different Unicode versions.
    vocabulary = _get_vocabulary(ranks)
    splitter = Split(Regex(pattern), "removed", invert=True)

    def encode_texts(texts: list[str]) -> list[list[int]]:
        pre_tokenized = [
            [match.encode() for match, _ in splitter.pre_tokenize_str(text)]
            for text in texts
        ]
        ids = vocabulary.encode(list(chain.from_iterable(pre_tokenized)))
        return [
            list(chain.from_iterable(islice(ids, len(pre_tokens))))
            for pre_tokens in pre_tokenized
        ]

    return CachedEncoder(encode_texts, may_cut=pattern == SPLIT_PATTERN)
