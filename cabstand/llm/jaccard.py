"""Exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Most blocks of the product are empty, and prefix filtering based on set sizes skips them: two similar rows share a
prefix column, which is in the short prefix of at least one of them. A column's anchor is the minimum row id with that
column in its short prefix. Similar rows always share an anchor, so it serves as the blocking key. Each anchor's rows
are multiplied in tiles of bounded weight, regardless of the size of the group.

Connected components are computed in two passes. The first compares each row against two small tiles, which connects
near-duplicates in linear time. The second compares the candidates that are still disconnected, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, RaggedArray, iter_sorted_groups
from cabstand.llm.frames import (
    digest,
    hidden,
    id_sort_key,
    join_summary,
    restore_columns,
    store,
    text_or_empty,
)
from cabstand.llm.incidence import incidence_matrix
from cabstand.llm.sparse_product import find_similar_rows, spanning_stars
from cabstand.operators.components import connected_components
from cabstand.operators.ranking import first_per_group

_ROW_WEIGHT = 1024
_SMALL_TILES_PER_TILE = 10
_EDGE_BATCH_SIZE = 1 << 16

# Bit flags for a row in an anchor group. Rows that share a flag need no comparison: they are either already connected
# or ruled out by the prefix filter.
_IN_CORE, _NO_SHORT_PREFIX = 1, 2
_KINDS = 4


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text with fewer than ``width`` words is one shingle;
    a null text, or one without words, matches nothing. Shingles are compared by 64-bit hashes. Matching uses only the
    text, so ids may be null or duplicated and other columns are ignored. Empty input produces empty output.

    A tile holds about ``tile_rows`` rows, or fewer if they are long. A task multiplies two tiles at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_rows: int = 320,
    ):
        if width < 1 or tile_rows < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and tile_rows must be positive, and the threshold above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_weight = tile_rows * _ROW_WEIGHT
        self._members, self._matrix = incidence_matrix(docs, width, self._threshold)

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component."""
        component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(
            F.col("first.first_id")
        )
        members = self._members.join(self._firsts, "digest")
        return members.select(
            "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
        )

    def first_of_each_group(self) -> DataFrame:
        """Deduplicate the input to the full row with the minimum id per component. Repeated rows are kept once."""
        is_first = (F.col("digest") == F.col("first.digest")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("first.first_id"))
        duplicates = self._members.join(self._firsts, "digest").where(
            (F.col("size") > 0) & ~is_first
        )
        key = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            digest(text_or_empty()).alias("digest"),
        )
        row_hash = F.xxhash64(
            F.to_json(F.struct(*hidden(self._docs.drop("text"))))
        ).alias("others")
        rows = first_per_group(
            self._docs.select(key.alias("key"), row_hash, *hidden(self._docs)),
            ["key"],
            ["others"],
        )
        rows = rows.join(
            duplicates.select(F.struct("doc_id", "digest").alias("key")),
            "key",
            "left_anti",
        )
        return rows.select(restore_columns(self._docs))

    def copies(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``first_id``, the minimum id among rows with identical text."""
        return self._members.join(self._matrix, "digest").select("doc_id", "first_id")

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

        Each text is identified by its ``first_id`` from :meth:`copies`. Near-duplicates produce many pairs; computing
        components does not require enumerating them.
        """
        edges = self._multiply(
            self._remaining_blocks(self._anchors.withColumn("node", F.col("row"))),
            every_link=True,
        )
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "overlap"
        ).distinct()
        for side in "ab":
            edges = edges.join(
                self._matrix.select("row", "first_id", "size").toDF(
                    side, f"id_{side}", f"n_{side}"
                ),
                side,
            )
        is_ordered = id_sort_key("id_a") <= id_sort_key("id_b")
        return edges.select(
            F.when(is_ordered, F.col("id_a")).otherwise(F.col("id_b")).alias("left_id"),
            F.when(is_ordered, F.col("id_b"))
            .otherwise(F.col("id_a"))
            .alias("right_id"),
            F.expr("overlap / (n_a + n_b - overlap)").alias("similarity"),
        )

    @cached_property
    def _anchors(self) -> DataFrame:
        """One record per ``row`` and prefix ``anchor``, with its ``weight``. ``is_home`` flags its minimum anchor."""
        weight = F.greatest(
            F.expr("octet_length(columns) DIV 8"), F.lit(_ROW_WEIGHT)
        ).alias("weight")
        entries = self._matrix.select("row", weight, "prefix", "short_prefix")
        entries = entries.select("*", F.posexplode("prefix").alias("place", "column"))
        in_short_prefix = F.col("place") < F.col("short_prefix")
        anchor = F.min(F.when(in_short_prefix, F.col("row"))).alias("anchor")
        column_stats = entries.groupBy("column").agg(anchor, F.count("*").alias("n"))
        anchors = join_summary(
            entries, column_stats.where("n > 1 AND anchor IS NOT NULL"), "column"
        )
        anchors = (
            anchors.repartition("row")
            .groupBy("anchor", "row", "weight")
            .agg(F.bool_or(in_short_prefix).alias("is_short"))
        )
        return store(
            anchors.selectExpr(
                "*", "anchor = min(anchor) OVER (PARTITION BY row) AS is_home"
            ),
            "anchors",
        )

    @cached_property
    def _firsts(self) -> DataFrame:
        """Each distinct text's ``digest``, ``size`` and ``first``, its component representative's digest and id."""
        initial_labels = store(
            connected_components(self._multiply(self._home_blocks())).toDF(
                "row", "node"
            ),
            "near-copies",
        )
        anchor_stats = self._anchors.groupBy("anchor").agg(
            F.bool_and("is_home").alias("home"), self._small_tiles()
        )
        members = join_summary(
            self._anchors,
            anchor_stats.where("NOT home OR tiles > 1"),
            "anchor",
            "left_semi",
        )
        members = store(_relabel(members, initial_labels, "row", "node"), "unsettled")
        final_labels = connected_components(
            self._multiply(self._remaining_blocks(members))
        ).toDF("node", "component")

        texts = self._matrix.select("row", "digest", "size", "first_id")
        texts = store(
            _relabel(
                _relabel(texts, initial_labels, "row", "node"),
                final_labels,
                "node",
                "component",
            ),
            "components",
        )
        first = F.min(F.struct(id_sort_key("first_id"), "digest", "first_id")).alias(
            "first"
        )
        return join_summary(
            texts, texts.groupBy("component").agg(first), "component"
        ).select("digest", "size", "first")

    def _home_blocks(self) -> DataFrame:
        """Block rows by their minimum anchor. In large groups, each row goes to two random tiles to connect them."""
        rows = self._anchors.where("is_home")
        rows = join_summary(
            rows, rows.groupBy("anchor").agg(self._small_tiles()), "anchor"
        )
        tile_ids = F.array_distinct(
            F.array(
                *(F.pmod(F.xxhash64("row", F.lit(salt)), "tiles") for salt in (1, 2))
            )
        )
        tiled = rows.withColumn("tile", F.explode(tile_ids))
        return tiled.select(
            F.concat_ws("/", "anchor", "tile").alias("block"),
            "row",
            F.col("row").alias("node"),
        )

    def _remaining_blocks(self, members: DataFrame) -> DataFrame:
        """Build blocks that cover every pair of rows in an anchor group, except pairs that share a flag.

        An anchor's core is its ``node`` with the largest total weight. Rows are tiled by their flags, and each block
        pairs two tiles with no flag in common.
        """
        nodes = members.groupBy("anchor", "node").agg(F.sum("weight").alias("weight"))
        core = F.max(F.struct("weight", "node"))["node"].alias("core")
        cores = nodes.groupBy("anchor").agg(core, F.count("*").alias("n"))
        flags = F.expr(
            f"IF(node = core, {_IN_CORE}, 0) + IF(is_short, 0, {_NO_SHORT_PREFIX})"
        )
        members = store(
            join_summary(members, cores.where("n > 1"), "anchor").withColumn(
                "kind", flags
            ),
            "tile-members",
        )
        weights = (
            F.expr(f"sum(IF(kind = {flags}, weight, 0))") for flags in range(_KINDS)
        )
        tile_counts = F.array(
            *(F.ceil(weight / self._tile_weight) for weight in weights)
        ).alias("tiles")

        def get_candidate_tiles(num_tiles: Column, flags: Column) -> Column:
            tile_ids = F.sequence(
                flags.cast("bigint"), num_tiles * _KINDS - 1, F.lit(_KINDS)
            )
            return F.when(
                (num_tiles > 0) & (flags.bitwiseAND(F.col("kind")) == 0), tile_ids
            ).otherwise(F.array())

        tile = (
            F.pmod(F.xxhash64("row"), F.col("tiles")[F.col("kind")]) * _KINDS
            + F.col("kind")
        ).alias("tile")
        other_tile = F.explode(
            F.flatten(F.transform("tiles", get_candidate_tiles))
        ).alias("partner")
        tiled = join_summary(
            members, members.groupBy("anchor").agg(tile_counts), "anchor"
        ).select("*", tile, other_tile)
        block = F.concat_ws(
            "/", "anchor", F.least("tile", "partner"), F.greatest("tile", "partner")
        )
        return tiled.where("tile != partner").select(
            block.alias("block"), "row", "node"
        )

    def _multiply(self, blocks: DataFrame, every_link: bool = False) -> DataFrame:
        """Return each block's spanning edges (``a``, ``b``), or all edges with their overlap if ``every_link``."""
        threshold = self._threshold
        output_cols = ["a", "b", "overlap"] if every_link else ["a", "b"]

        def find_edges(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            rows = RaggedArray.of_bytes(block["columns"], "<i8")
            nodes = block["node"].to_numpy()
            left, right, overlap = find_similar_rows(
                rows, block["size"].to_numpy(), threshold
            )
            return (
                (nodes[left], nodes[right], overlap)
                if every_link
                else spanning_stars(nodes, left, right)
            )

        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            edge_buffer, buffer_size = [], 0
            for block_batches in iter_sorted_groups(batches, "block"):
                edge_buffer.append(
                    np.stack(find_edges(pa.concat_batches(list(block_batches))))
                )
                buffer_size += 1 + edge_buffer[-1].shape[1]
                if buffer_size >= _EDGE_BATCH_SIZE:
                    yield pa.record_batch(list(np.hstack(edge_buffer)), output_cols)
                    edge_buffer, buffer_size = [], 0
            if edge_buffer:
                yield pa.record_batch(list(np.hstack(edge_buffer)), output_cols)

        rows = blocks.join(
            self._matrix.select("row", "size", "columns").where(
                "octet_length(columns) > 0"
            ),
            "row",
        )
        rows = (
            rows.select("block", "node", "size", "columns")
            .repartition("block")
            .sortWithinPartitions("block")
        )
        return rows.mapInArrow(
            process_partition, ", ".join(f"{name} bigint" for name in output_cols)
        )

    def _small_tiles(self) -> Column:
        return F.ceil(
            F.sum("weight") * _SMALL_TILES_PER_TILE / self._tile_weight
        ).alias("tiles")


def _relabel(
    df: DataFrame, labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col`` by left-joining ``labels`` on ``key_col``; unmatched rows fall back to ``key_col``."""
    return df.join(labels, key_col, "left").withColumn(
        label_col, F.coalesce(label_col, key_col)
    )
