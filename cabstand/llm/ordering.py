"""Partition a corpus into size-balanced blocks of consecutive documents, shuffling the text once.

Block boundaries fall where the prefix sum of text sizes crosses a multiple of the block size. Unlike sample-based
range partitions, the blocks are balanced by bytes and deterministic across runs and clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import ROW_BYTES
from cabstand.llm.frames import id_sort_key, store, select_texts
from cabstand.operators.ranking import add_running_totals
from cabstand.shipping import ship_package

MAX_BLOCKS = 100_000
"""Maximum number of blocks created by :func:`partition_by_doc_id`. A larger corpus gets larger blocks."""

_KEY = np.dtype([("id", "i8"), ("no_id", "?"), ("tie", "i8")])
_COPIES_AT_ONCE = 4096


def partition_by_doc_id(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``text`` in ascending order, one block of consecutive documents per partition.

    Null ids sort last, and ties are broken by a 64-bit hash of the text. Rows that share an id, including exact
    duplicates, can span as many blocks as their size requires.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    ship_package(docs.sparkSession)
    sort_key = F.struct(
        id_sort_key().alias("id"),
        F.isnull("doc_id").alias("no_id"),
        F.xxhash64("text").alias("tie"),
    )
    texts = select_texts(docs).withColumn("key", sort_key)
    offsets = _places(texts, block_bytes)
    block_starts = offsets.groupBy(F.expr("int(start DIV block_bytes) AS block"))
    block_starts = block_starts.agg(
        F.min("key").alias("key"),
        F.max("last_block").alias("last"),
        F.max("crowded").alias("crowded"),
    )
    block_starts = block_starts.toArrow().sort_by("block")
    block_ids = block_starts["block"].to_numpy()
    boundaries = _to_sortable_keys(block_starts["key"].combine_chunks())[1:]

    @F.arrow_udf("int")
    def get_block_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            block_ids[
                np.searchsorted(boundaries, _to_sortable_keys(keys), side="right")
            ],
            pa.int32(),
        )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.select(get_block_id("key").alias("block"), "key", "doc_id", "text")

    if any(block_starts["crowded"].to_pylist()):
        skewed_keys = store(offsets.where("crowded"), "crowded-rows")
        blocks = assign_blocks(texts.join(skewed_keys, "key", "left_anti")).unionByName(
            _replicate_skewed_rows(texts, skewed_keys)
        )
    else:
        blocks = assign_blocks(texts)
    blocks = blocks.repartitionById(
        max(block_starts["last"].to_pylist(), default=0) + 1, "block"
    )
    return blocks.sortWithinPartitions("key.id", "key.no_id", "key.tie").select(
        "block", "doc_id", "text"
    )


def _places(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Compute the row count (``copies``), row ``size`` and ``start`` byte offset of each ``key`` in the sorted corpus.

    A key is skewed (``crowded``) if its duplicates alone fill a block, so skewed keys never outnumber blocks.
    """
    row_size = F.max(F.octet_length("text").cast("bigint") + ROW_BYTES).alias("size")
    sizes = (
        texts.groupBy("key")
        .agg(F.count("*").alias("copies"), row_size)
        .repartitionByRange("key")
    )
    sizes = store(sizes.withColumn("range", F.spark_partition_id()), "text-sizes")
    offsets = add_running_totals(
        sizes, [], "key", F.col("range"), {"bytes": F.col("copies") * F.col("size")}
    )
    offsets = offsets.selectExpr(
        "key",
        "copies",
        "size",
        "bytes - copies * size AS start",
        f"greatest({block_bytes}, bytes_total DIV {MAX_BLOCKS} + 1) AS block_bytes",
    )
    offsets = offsets.withColumn(
        "crowded", F.expr("(copies - 1) * size >= block_bytes")
    )
    return offsets.withColumn(
        "last_block",
        F.expr("(start + IF(crowded, copies - 1, 0) * size) DIV block_bytes"),
    )


def _replicate_skewed_rows(texts: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Regenerate each skewed key's duplicates from one row, so every copy's offset is stable across task retries."""
    distinct_rows = texts.join(skewed_keys, "key").distinct()
    chunks = distinct_rows.withColumn(
        "first", F.explode(F.expr(f"sequence(0, copies - 1, {_COPIES_AT_ONCE})"))
    )
    # An explicit partition count stops AQE from coalescing these few rows back into one task.
    chunks = chunks.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "key", "first"
    )
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_AT_ONCE}, copies) - 1)) AS copy",
    )
    return copies.selectExpr(
        "int((start + copy * size) DIV block_bytes) AS block", "key", "doc_id", "text"
    )


def _to_sortable_keys(keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [field.to_numpy(zero_copy_only=False) for field in keys.flatten()], dtype=_KEY
    )
