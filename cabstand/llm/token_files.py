"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is one stream of token ids in ascending ``doc_id`` order, split into shards at document boundaries. Each
shard has three headerless files of little-endian integers:

- ``NAME.tokens``: the token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.offsets``: each document's start offset in the shard, plus the final end offset, as uint64;
- ``NAME.docs``: the document ids, as int64. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards, each with the ``token_base`` and ``doc_base`` at which it starts in the
stream. It is written last and lists only files from successful tasks, so losing an executor cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.llm.arrays import Batches, RaggedArray, rebatch_by_size, run_offsets
from cabstand.llm.ordering import partition_by_doc_id
from cabstand.llm.tokens import ID_TYPE, library_encoder
from cabstand.shipping import ship_package
from cabstand.sources.files import Folder, resolve_arrow_path

_SHARD_SCHEMA = (
    "shard bigint, name string, id_bytes bigint, n_docs bigint, n_tokens bigint"
)
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shards to a new directory and return the manifest.

    A shard holds about ``shard_bytes`` of text. Tasks write shards in parallel; the base offsets are prefix sums over
    one row per shard. Null or empty text encodes to just ``end_id``. Duplicate rows are all written, with ties on
    ``doc_id`` ordered by text hash. Empty input gives an empty manifest. Raises ``FileExistsError`` if the directory
    already holds a completed corpus.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} holds token files already")
    base_uri = folder.uri
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_size(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = first_batch["block"][0].as_py()
        n_docs = 0
        n_tokens = 0
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        filesystem, stem = resolve_arrow_path(f"{base_uri}/{name}")
        with (
            filesystem.open_output_stream(f"{stem}.tokens") as tokens_file,
            filesystem.open_output_stream(f"{stem}.offsets") as offsets_file,
            filesystem.open_output_stream(f"{stem}.docs") as doc_ids_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                ids = (
                    library_encoder(tokenizer_json)
                    .encode(RaggedArray.of_bytes(batch["text"]))
                    .appended(end_id)
                )
                tokens_file.write(ids.values.astype(f"<u{id_bytes}"))
                offsets_file.write((ids.offsets[1:] + n_tokens).astype("<u8"))
                doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(ids), n_tokens + len(ids.values)
        row = {
            "shard": shard_id,
            "name": name,
            "id_bytes": id_bytes,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])

    ship_package(spark)
    folder.create()
    shards = partition_by_doc_id(docs, shard_bytes).mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    running_window = Window.orderBy("shard")
    base_offsets = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(running_window) - F.col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    shards.withColumns(base_offsets).write.parquet(f"{base_uri}/manifest")
    return read_manifest(spark, base_uri)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_SHARD_SCHEMA}, doc_base bigint, token_base bigint"
    ).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and packed token ``ids``, including the end id."""
    base_uri = Folder(spark, path).uri

    def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from ShardReader(base_uri, row["name"], row["id_bytes"]).documents(
                row["token_base"]
            )

    ship_package(spark)
    manifest = read_manifest(spark, base_uri)
    shards = manifest.repartitionById(
        max(1, manifest.count()), F.col("shard").cast("int")
    )
    return shards.mapInArrow(read_shards, "doc_id bigint, start bigint, ids binary")


class ShardReader:
    """Random-access reader for one shard: ``shard[n]`` returns the token ids of its ``n``-th document."""

    def __init__(self, base_uri: str, name: str, id_bytes: int):
        self._tokens = _DiskArray(f"{base_uri}/{name}.tokens", f"<u{id_bytes}")
        self._offsets = _DiskArray(f"{base_uri}/{name}.offsets", "<u8")
        self._doc_ids = _DiskArray(f"{base_uri}/{name}.docs", "<i8")

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        if not 0 <= number < len(self):
            raise IndexError(number)
        return self._tokens.read(*self._offsets.read(number, number + 2).tolist())

    def documents(self, token_base: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of bounded size."""
        offsets = self._offsets.read(0, len(self) + 1).view(np.int64)
        for start, end in pairwise(
            run_offsets(offsets[:-1] // _ID_BATCH_SIZE).tolist()
        ):
            non_null_doc_ids = pa.array(self._doc_ids.read(start, end))
            ids = self._tokens.read(offsets[start], offsets[end]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [
                            non_null_doc_ids,
                            pa.nulls(end - start - len(non_null_doc_ids), pa.int64()),
                        ]
                    ),
                    "start": offsets[start:end] + token_base,
                    "ids": RaggedArray(
                        ids, offsets[start : end + 1] - offsets[start]
                    ).to_bytes(),
                }
            )


class _DiskArray:
    """A file-backed array that uses memory mapping on a local filesystem and range reads on a remote store."""

    def __init__(self, uri: str, dtype: str):
        filesystem, path = resolve_arrow_path(uri)
        self._file = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._dtype = np.dtype(dtype)

    def __len__(self) -> int:
        return self._file.size() // self._dtype.itemsize

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the elements in ``[start, end)``, clamping ``end`` to the array length."""
        count = min(end, len(self)) - start
        if count <= 0:
            return np.empty(0, self._dtype)
        self._file.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._file.read_buffer(count * self._dtype.itemsize), self._dtype
        )
