"""Split delivered files into records in a single streaming pass, reporting corruption per file.

Spark's built-in readers either fail the whole scan on a corrupt file or silently return partial data from it.
"""

from __future__ import annotations

import gzip
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cabstand.shipping import ship_package
from cabstand.sources.files import resolve_arrow_path
from cabstand.sources.tables import create_local_df

CORRUPT_POSITION = -1
"""Sentinel ``position`` of the last row for a file that is truncated, fails its checksum or has an unclosed quote."""

_CHUNK_BYTES = 8 << 20
_MAX_RECORD_BYTES = 256 << 20


def read_records(spark: SparkSession, uris: Sequence[str], quoted: bool) -> DataFrame:
    """Return each record's ``line_text``, zero-based ``position`` and ``part`` (its file's index in ``uris``).

    ``.gz`` files are decompressed. Records end at a line feed; with ``quoted``, only at one outside quotes.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            for positions, records in _read_file_records(file["uri"], quoted):
                file_indices = np.full(len(records), file["part"])
                yield pa.record_batch(
                    {"part": file_indices, "position": positions, "text": records}
                )

    ship_package(spark)
    num_tasks = min(len(uris), int(spark.conf.get("spark.sql.shuffle.partitions")))
    files = create_local_df(
        spark, enumerate(uris), {"part": "int", "uri": "string"}
    ).repartitionById(num_tasks, "part")
    records = files.mapInArrow(
        read_partition, "part bigint, position bigint, text binary"
    )
    return records.selectExpr("part", "position", "string(text) AS line_text")


def split_records(chunks: Iterable[bytes], quoted: bool) -> Iterator[pa.Array]:
    """Split a byte stream into records without line endings. Raise ``EOFError`` on an unterminated record."""
    remainder = b""
    for chunk in chain(chunks, [None]):
        data = remainder + (b"\n" * bool(remainder) if chunk is None else chunk)
        byte_values = np.frombuffer(data, np.uint8)
        newlines = np.flatnonzero(byte_values == ord("\n"))
        if quoted:
            newlines = newlines[
                np.searchsorted(np.flatnonzero(byte_values == ord('"')), newlines) % 2
                == 0
            ]
        offsets = np.concatenate([[0], newlines + 1]).astype(np.int32)
        if len(newlines):
            lines = pa.Array.from_buffers(
                pa.binary(),
                len(newlines),
                [None, pa.py_buffer(offsets), pa.py_buffer(data)],
            )
            yield pc.if_else(
                pc.ends_with(lines, "\r\n"),
                pc.binary_slice(lines, 0, -2),
                pc.binary_slice(lines, 0, -1),
            )
        remainder = data[offsets[-1] :]
        if len(remainder) > (0 if chunk is None else _MAX_RECORD_BYTES):
            raise EOFError("a record never ends")


def _read_file_records(uri: str, quoted: bool) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(positions, records)`` batches for one file. Storage errors propagate so that Spark retries the task."""
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_input_stream(path, compression=None) as raw:
        stream, count = (
            gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
        ), 0
        try:
            chunks = iter(partial(stream.read, _CHUNK_BYTES), b"")
            for records in split_records(
                chain([next(chunks, b"").removeprefix(BOM_UTF8)], chunks), quoted
            ):
                yield count + np.arange(len(records)), records
                count += len(records)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield np.array([CORRUPT_POSITION]), pa.nulls(1, pa.binary())
