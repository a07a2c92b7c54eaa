"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Each vector is ranked on several Hilbert curves by a range-partitioned sort of the curve keys. A query is compared with
the candidates in a window around its rank on each curve; the results are merged and reranked by exact distance.

The required window size depends on the data: small for clustered embeddings, large for unstructured vectors. It is
calibrated by running an exact search on a sample of queries and choosing a window that meets the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, iter_sorted_groups
from cabstand.llm.frames import (
    shuffle_cleanup,
    join_summary,
    store,
    materialize_with_ids,
)
from cabstand.llm.hilbert import HilbertCurves
from cabstand.operators.ranking import first_per_group, top_n_per_group
from cabstand.shipping import ship_package
from cabstand.sources.files import freeing_scratch, new_scratch_folder
from cabstand.sources.tables import create_local_df, replace_table

_RESULT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}
_CANDIDATE_SCHEMA = "point bigint, vec_id bigint, score double"
_DIGEST_COLUMNS = ["hash_1", "hash_2"]
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``count`` neighbours on ``curves`` Hilbert curves, within ``window`` ranks on either side.

    If ``window`` is None, the smallest window that reaches ``target_recall`` on ``sample_queries`` queries is used. The
    curves are fitted on ``sample_vectors`` rows. Both samples are hash-based, and no other vectors are collected to the
    driver. A task compares one ``segment`` of consecutive ranks at a time with the queries whose windows overlap it.
    Vectors are shuffled once per curve, but shuffle files for only ``curves_at_once`` curves are on disk at a time.
    """

    count: int = 10
    curves: int = 16
    window: int | None = None
    target_recall: float = 0.96
    sample_queries: int = 128
    sample_vectors: int = 2048
    segment: int = 2048
    curves_at_once: int = 4

    def __post_init__(self) -> None:
        sizes = (
            self.count,
            self.curves,
            self.sample_queries,
            self.sample_vectors,
            self.segment,
            self.curves_at_once,
        )
        if min(sizes) < 1 or (self.window or 0) < 0 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "sizes must be positive, and the target recall above 0 and at most 1"
            )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double precision, and
    ties go to the smaller id. A query never matches its own id. Rows are skipped if the id or vector is null, or if the
    vector is empty, is all zeros, contains a null or non-finite value, or differs from the most common dimension.
    Duplicate ids count once, with their minimum distance. If there are fewer candidates than requested, all are
    returned. Empty input returns an empty DataFrame.
    """
    index = CurveIndex(vectors, queries, config)
    return index.search(
        index.measure_window() if config.window is None else config.window
    )


class CurveIndex:
    """A materialized table of candidates and distinct query vectors, with each point's rank on every curve.

    Queries with the same vector share one lookup. One extra neighbour is therefore retrieved, so that enough remain
    after each query's self-match is removed.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        config: SearchConfig = SearchConfig(),
    ):
        ship_package(spark := vectors.sparkSession)
        self._search = config
        self._sought = config.count + 1
        self._queries = _select_valid_vectors(queries)
        self._points = None
        path = new_scratch_folder(spark, "curve-index")
        with freeing_scratch(spark), shuffle_cleanup(spark):
            points = materialize_with_ids(
                _points(_select_valid_vectors(vectors), self._queries, self._sought),
                "point",
                "points",
            )
            if len(
                sample := _sample(points.where("NOT is_query"), config.sample_vectors)
            ):
                ranks = _ranks(
                    points, HilbertCurves.fit(_matrix(sample), config.curves)
                )
                self._points = replace_table(points.join(ranks, "point"), path)

    def measure_window(self) -> int:
        """Return the smallest window that reaches the target recall on the sampled queries."""
        config, k = self._search, self._sought
        if self._points is None or not len(
            sample := _sample(self._points.where("is_query"), config.sample_queries)
        ):
            return 0

        def find_exact_neighbours(batches: Batches) -> Iterator[pa.RecordBatch]:
            for candidates in _slice_batches(batches, config.segment):
                for queries in _slice_batches([sample], _QUERY_BATCH_SIZE):
                    query_idx, candidate_idx, neighbours = _find_top_k(
                        queries, candidates, k
                    )
                    rank_distances = np.abs(
                        _matrix(queries, "ranks")[query_idx]
                        - _matrix(candidates, "ranks")[candidate_idx]
                    ).min(axis=1)
                    neighbours = neighbours.append_column(
                        "apart", pa.array(rank_distances, pa.int64())
                    )
                    yield neighbours.filter(
                        pc.not_equal(
                            neighbours["vec_id"], queries["vec_id"].take(query_idx)
                        )
                    )

        neighbours = self._points.where("NOT is_query").mapInArrow(
            find_exact_neighbours, f"{_CANDIDATE_SCHEMA}, apart bigint"
        )
        rank_distances = top_n_per_group(
            neighbours, ["point"], ["score", "vec_id"], config.count, "rank"
        ).toArrow()["apart"]
        return (
            int(np.quantile(rank_distances, config.target_recall, method="higher"))
            if len(rank_distances)
            else 0
        )

    def search(self, window: int) -> DataFrame:
        """Search as in :func:`nearest_neighbours`, widening ``window`` if needed to cover enough candidates."""
        if self._points is None:
            return create_local_df(self._queries.sparkSession, [], _RESULT_COLUMNS)
        curves = range(self._search.curves)
        step = self._search.curves_at_once
        partial_results = (
            self._in_windows(max(window, self._sought), curves[start : start + step])
            for start in curves[::step]
        )
        candidates = reduce(
            lambda acc, df: acc.union(df),
            (store(result, "window-neighbours") for result in partial_results),
        )
        top_k = top_n_per_group(
            _nearest_per_id(candidates, "point"),
            ["point"],
            ["score", "vec_id"],
            self._sought,
            "place",
        )
        query_points = self._queries.selectExpr(
            *_DIGEST_COLUMNS, "vec_id AS query_id"
        ).distinct()
        query_points = query_points.join(
            self._points.where("is_query").select(*_DIGEST_COLUMNS, "point"),
            _DIGEST_COLUMNS,
        )
        neighbours = _nearest_per_id(
            join_summary(query_points, top_k, "point").where("vec_id != query_id"),
            "query_id",
        )
        return top_n_per_group(
            neighbours, ["query_id"], ["score", "vec_id"], self._search.count, "rank"
        ).select(*_RESULT_COLUMNS)

    def _in_windows(self, window: int, curves: range) -> DataFrame:
        """Return each query point's nearest candidates in every segment of ``curves`` that its window overlaps."""
        k = self._sought
        segment_size = self._search.segment

        def rerank(batches: Batches) -> Iterator[pa.RecordBatch]:
            """Buffer each segment's candidates, which sort first, then stream its queries against them."""
            for segment_batches in iter_sorted_groups(batches, "stretch"):
                candidates = None
                for batch in segment_batches:
                    new_candidates = batch.filter(pc.invert(batch["is_query"]))
                    candidates = (
                        new_candidates
                        if candidates is None
                        else pa.concat_batches([candidates, new_candidates])
                    )
                    if not len(candidates):
                        break
                    for queries in _slice_batches(
                        [batch.filter(batch["is_query"])], _QUERY_BATCH_SIZE
                    ):
                        in_window = (
                            np.abs(
                                queries["rank"].to_numpy()[:, None]
                                - candidates["rank"].to_numpy()
                            )
                            <= window
                        )
                        yield _find_top_k(queries, candidates, k, in_window)[2]

        ranks = F.slice("ranks", curves.start + 1, len(curves))
        curve_points = self._points.select(
            "*", F.posexplode(ranks).alias("curve", "rank")
        )
        radius = f"if(is_query, {window}, 0)"
        segments = F.expr(
            f"sequence(greatest(rank - {radius}, 0) DIV {segment_size}, (rank + {radius}) DIV {segment_size})"
        )
        curve_points = curve_points.withColumn("segment", F.explode(segments))
        partition_key = (F.col("segment") * len(curves) + F.col("curve")).alias(
            "stretch"
        )
        curve_points = curve_points.select(
            partition_key, "is_query", "rank", "point", "vec_id", "vector"
        ).repartition("stretch")
        return curve_points.sortWithinPartitions("stretch", "is_query").mapInArrow(
            rerank, _CANDIDATE_SCHEMA
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Filter out invalid rows and add a 128-bit digest of each ``vector``."""
    df = df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("vector"),
    )
    # NaN sorts above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    df = df.where(
        F.isnotnull("vec_id")
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists("vector", F.isnull)
    )
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )


def _points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union deduplicated candidates and queries. Only a vector's ``k`` smallest ids can be returned, so drop the rest."""
    dimension = (
        vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    deduplicated = first_per_group(vectors, [*_DIGEST_COLUMNS, "vec_id"], ["vec_id"])
    candidates = top_n_per_group(
        deduplicated, _DIGEST_COLUMNS, ["vec_id"], k, "copy"
    ).drop("copy")
    distinct_queries = first_per_group(queries, _DIGEST_COLUMNS, ["vec_id"])
    points = candidates.withColumn("is_query", F.lit(False)).unionByName(
        distinct_queries.withColumn("is_query", F.lit(True))
    )
    return points.where(F.size("vector") == dimension)


def _sample(points: DataFrame, size: int) -> pa.RecordBatch:
    """Sample up to ``size`` rows by hash. Prefiltering avoids having every task return ``size`` rows."""
    prefiltered = points.where(
        F.pmod("hash_1", F.lit(points.count() // (4 * size) + 1)) == 0
    )
    table = prefiltered.orderBy("hash_2", "vec_id").limit(size).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _ranks(points: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Rank each ``point`` on every curve by the number of candidates at or before it.

    The keys of all curves are range-partitioned and sorted together, with ties broken by id. Each partition counts its
    candidates locally, and prefix sums over one row per partition and curve give the global offsets.
    """

    def emit_curve_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("vector")
            for curve, keys in enumerate(curves.keys(_matrix(batch))):
                yield metadata.append_column(
                    "curve", pa.repeat(curve, len(keys))
                ).append_column("key", pa.array(keys))

    def count_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for curve_batches in iter_sorted_groups(batches, "curve"):
            counts = [0]
            for batch in curve_batches:
                counts = counts[-1] + np.cumsum(
                    ~batch["is_query"].to_numpy(zero_copy_only=False)
                )
                yield batch.select(["point", "curve"]).append_column(
                    "in_range", pa.array(counts)
                )

    keys = points.select("vec_id", "is_query", "point", "vector")
    keys = keys.mapInArrow(
        emit_curve_keys,
        "vec_id bigint, is_query boolean, point bigint, curve bigint, key bigint",
    )
    keys = keys.repartitionByRange("key", "vec_id").sortWithinPartitions(
        "curve", "key", "vec_id", "is_query"
    )
    local_ranks = keys.mapInArrow(
        count_candidates, "point bigint, curve bigint, in_range bigint"
    )
    local_ranks = store(
        local_ranks.withColumn("range", F.spark_partition_id()), "curve-ranks"
    )
    partition_sizes = local_ranks.groupBy("curve", "range").agg(
        F.max("in_range").alias("size")
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy("curve").orderBy("range")
    ) - F.col("size")
    ranked = join_summary(
        local_ranks,
        partition_sizes.withColumn("before", partition_offset),
        ["curve", "range"],
    )
    ranks = F.collect_list(
        F.struct("curve", (F.col("before") + F.col("in_range")).alias("rank"))
    )
    return (
        ranked.repartition("point")
        .groupBy("point")
        .agg(F.sort_array(ranks)["rank"].alias("ranks"))
    )


def _nearest_per_id(candidates: DataFrame, query_col: str) -> DataFrame:
    return candidates.groupBy(query_col, "vec_id").agg(F.min("score").alias("score"))


def _find_top_k(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    k: int,
    mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Find each query's ``k`` nearest candidates among the pairs allowed by ``mask``.

    Returns query indices, candidate indices, and a batch of ids and exact distances. Candidates are prefiltered using
    a matrix product, with a tolerance that covers its rounding error.
    """
    point_ids = queries["point"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    left = _matrix(queries)
    right = _matrix(candidates)
    with np.errstate(over="ignore", invalid="ignore"):
        sq_norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
        approx_sq_dists = sq_norms - 2 * left @ right.T
        tolerance = sq_norms * (4 * (left.shape[1] + 2) * np.finfo(float).eps)
        kth = min(k, len(vec_ids)) - 1
        upper_bounds = np.partition(
            np.where(mask, approx_sq_dists + tolerance, np.inf), kth, axis=1
        )[:, kth, None]
        query_idx, candidate_idx = np.nonzero(
            mask & ~(approx_sq_dists - tolerance > upper_bounds)
        )
        scores = np.empty(len(candidate_idx))
        for start in range(0, len(candidate_idx), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            scores[chunk] = np.sqrt(
                ((left[query_idx[chunk]] - right[candidate_idx[chunk]]) ** 2).sum(
                    axis=1
                )
            )
    order = np.lexsort((vec_ids[candidate_idx], scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    neighbours = {
        "point": point_ids[query_idx[top_k]],
        "vec_id": vec_ids[candidate_idx[top_k]],
        "score": scores[top_k],
    }
    return query_idx[top_k], candidate_idx[top_k], pa.record_batch(neighbours)


def _matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return batch[column].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)


def _slice_batches(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
