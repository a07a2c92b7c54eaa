"""Vectorized helpers for Arrow batches: ragged arrays, rebatching, grouping and word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

TARGET_BATCH_BYTES = 4 << 20
"""Bytes of text a task processes per batch. Intermediate arrays use roughly 20 times as much memory."""

ROW_BYTES = 16
"""Fixed per-row overhead, so that rows with empty text still count toward the batch size."""

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Interpret a string or binary column as rows of ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def appended(self, value: int, repeats: int = 1) -> RaggedArray:
        """Return a copy with ``value`` appended to every row ``repeats`` times."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], repeats), value)
        return RaggedArray(
            values, self.offsets + repeats * np.arange(len(self.offsets))
        )

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at 0 and ending at the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        - lengths.astype(np.uint64)
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(1, counts)
        tail = (
            chunks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail) + offsets.astype(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
    return hashes


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Split each text on ASCII whitespace and hash every word."""
    in_word = (texts.values != 32) & ((texts.values < 9) | (texts.values > 13))
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return RaggedArray(
        hash_spans(texts.values, starts, ends + 1 - starts),
        np.searchsorted(starts, texts.offsets),
    )


def rebatch_by_size(
    batches: Batches, column: str, limit: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``limit`` bytes in ``column``. Boundaries are independent of the input batching."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
            )
            yield from _iter_runs(batch, offsets[:-1] // limit)
            total_bytes = offsets[-1]

    for slices in _group_runs(iter_indexed_slices()):
        yield pa.concat_batches(list(slices))
        # Workers are reused across tasks, so release Arrow's unused pool memory to the executor's other processes.
        pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Batches, key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per key value. Input must be sorted by ``key``; groups need not fit in memory."""
    return _group_runs(
        run
        for batch in batches
        for run in _iter_runs(batch, batch[key].to_numpy(zero_copy_only=False))
    )


def _iter_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[object, pa.RecordBatch]]:
    for start, end in pairwise(run_offsets(keys).tolist()):
        yield keys[start], batch.slice(start, end - start)


def _group_runs(
    runs: Iterable[tuple[object, pa.RecordBatch]],
) -> Iterator[Iterator[pa.RecordBatch]]:
    return (map(itemgetter(1), group) for _, group in groupby(runs, itemgetter(0)))
