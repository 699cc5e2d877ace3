"""Approximate nearest neighbour search by Euclidean distance, using an IVF index and adaptive dimension scans.

Each vector has an integer id. Vectors that are null, zero, missing an id, or contain a null or non-finite component
are excluded, as are those whose dimension differs from the most common one among the indexed vectors. Rows are
deduplicated by id, keeping the smallest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize, create_empty_df, repartition_across_cores
from guestlist.llm.arrays import RaggedArray, concat_ranges
from guestlist.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Quantizer,
    fit_quantizer,
    nearest_centroid,
    squared_distances,
    compute_candidate_mask,
)
from guestlist.llm.frames import broadcast_if_small, column, hash_sample

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_LIST = 16
_QUERIES_PER_SCAN = 1024
# Candidates per requested neighbour in the first scan, which sets the distance bound for the second scan.
_FIRST_SCAN_ROWS = 50


class VectorIndex(NamedTuple):
    """IVF index of vectors by nearest centroid. Inverted lists are split into ``segments``, one row and task each."""

    quantizer: Quantizer
    list_rows: np.ndarray
    list_segments: np.ndarray
    segments: DataFrame


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    segment_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex | None:
    """Index the n valid vectors in about sqrt(n) inverted lists, or return None if there are no valid vectors.

    Only the centroids are fitted on a sample, of at most ``sample_rows``. Lists are split into segments of about
    ``segment_rows``, including skewed lists such as that of a very common vector.
    """
    valid_df = materialize(_get_valid_vectors(vectors, id_col, vector_col))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    if not (most_common := length_counts.orderBy(F.desc("count"), "length").first()):
        return None
    dimensions, n_vectors = most_common
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample = _to_matrix(
        hash_sample(valid_df, "id", sample_rows, n_vectors).toArrow()["vector"],
        dimensions,
    )
    quantizer = fit_quantizer(
        sample, max(1, min(math.isqrt(n_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST))
    )

    @F.arrow_udf("bigint")
    def assign_list(vectors: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centroid(_to_matrix(vectors, dimensions), quantizer.centroids)
        )

    def build_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        fields = {
            "ids": [group["id"].to_numpy()],
            "originals": [RaggedArray.of_lists(group["vector"]).values],
            "blocks": [
                quantizer.column_blocks(
                    _to_matrix(group["vector"], dimensions)
                ).tobytes()
            ],
        }
        return pa.table(
            {name: group[name][:1] for name in ("list", "segment")} | fields
        )

    valid_df = valid_df.withColumn("list", assign_list("vector"))
    list_rows = np.zeros(len(quantizer.centroids), np.int64)
    list_sizes = valid_df.groupBy("list").count().toArrow()
    list_rows[list_sizes["list"].to_numpy()] = list_sizes["count"].to_numpy()
    list_segments = np.maximum(-(-list_rows // segment_rows), 1)
    valid_df = valid_df.withColumn(
        "segment",
        F.pmod(F.xxhash64("id"), F.lit(list_segments.tolist())[F.col("list")]),
    )
    vector_type = valid_df.schema["vector"].dataType.simpleString()
    schema = f"list bigint, segment bigint, ids array<bigint>, originals {vector_type}, blocks binary"
    segments = materialize(
        valid_df.groupBy("list", "segment").applyInArrow(build_segment, schema)
    )
    return VectorIndex(quantizer, list_rows, list_segments, segments)


def find_nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    calibration_queries: int = 256,
    confidence: float = 2.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per ``query_id``, with a 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision distance between the original vectors, with ties broken by the smaller id. The
    vector with the query's own id is excluded. The number of probed lists is calibrated to the target ``recall`` by a
    brute-force search on at most ``calibration_queries`` queries. A higher ``confidence`` prunes candidates less
    aggressively. The full query set is neither broadcast nor collected, so it can be of any size.
    """
    if index is None:
        return _select_top_k(create_empty_df(queries.sparkSession, _HITS_SCHEMA), k)
    queries, sample = _prepare_queries_and_sample(
        index, _get_valid_vectors(queries, id_col, vector_col), calibration_queries
    )
    n_probes = _calibrate_num_probes(index, sample, k, recall)

    unbounded_queries = queries.withColumn("bound", F.lit(math.inf))
    first_hits = materialize(
        _select_top_k(
            _scan_segments(
                index,
                _route_queries_to_segments(index, unbounded_queries, k, None),
                k,
                confidence,
            ),
            k,
        )
    )
    bounds = first_hits.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("bound")
    )
    bounded_queries = queries.join(bounds, "query_id", "left").fillna(
        {"bound": math.inf}
    )
    second_hits = _scan_segments(
        index,
        _route_queries_to_segments(index, bounded_queries, k, n_probes),
        k,
        confidence,
    )
    return _select_top_k(first_hits.drop("rank").unionByName(second_hits), k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    sample_queries: int = 1000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float | None:
    """Return recall@k of ``results`` on at most ``sample_queries`` queries, or None if they have no true neighbours."""
    _, sample = _prepare_queries_and_sample(
        index, _get_valid_vectors(queries, id_col, vector_col), sample_queries
    )
    ground_truth = _brute_force_search(index, sample, k).select("query_id", "vec_id")
    return (
        ground_truth.join(results, ground_truth.columns, "left")
        .selectExpr("avg(int(rank IS NOT NULL))")
        .first()[0]
    )


def _prepare_queries_and_sample(
    index: VectorIndex, valid_df: DataFrame, limit: int
) -> tuple[DataFrame, pa.Table]:
    queries = materialize(
        valid_df.where(F.size("vector") == len(index.quantizer.origin)).toDF(
            "query_id", "vector"
        )
    )
    return queries, hash_sample(queries, "query_id", limit, queries.count()).toArrow()


def _get_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    if df.schema["vector"].dataType.simpleString() != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return (
        df.where(F.col("id").isNotNull() & is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        RaggedArray.of_lists(vectors).values.astype(np.float64).reshape(-1, dimensions)
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), *hits.columns[1:]).where(
        F.col("rank") <= k
    )


def _calibrate_num_probes(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of lists to probe to reach the target ``recall`` on the sampled queries."""
    centroids = index.quantizer.centroids
    list_ranks = (
        squared_distances(_to_matrix(sample["vector"], centroids.shape[1]), centroids)
        .argsort()
        .argsort()
    )
    list_ranks = dict(zip(sample["query_id"].to_pylist(), list_ranks, strict=True))
    probe_depths = [
        list_ranks[hit.query_id][hit.list]
        for hit in _brute_force_search(index, sample, k).collect()
    ]
    return 1 + int(np.quantile(probe_depths or [0], recall, method="higher"))


def _brute_force_search(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    """Return the exact nearest neighbours of a small query sample, with the ``list`` that contains each neighbour."""
    dimensions = len(index.quantizer.origin)
    query_ids = sample["query_id"].to_numpy()
    queries = _to_matrix(sample["vector"], dimensions)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_distances = np.full((len(queries), k), np.inf)
        for segment in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ids = RaggedArray.of_lists(segment["ids"]).values
            distances = squared_distances(
                queries, _to_matrix(segment["originals"], dimensions)
            )
            distances[np.equal.outer(query_ids, ids)] = np.inf
            merged = np.hstack([top_distances, distances])
            top_indices = np.argpartition(merged, k - 1)[:, :k]
            top_distances = np.take_along_axis(merged, top_indices, axis=1)
            is_new = (top_indices >= k) & (top_distances < np.inf)
            hits = (
                query_ids[np.nonzero(is_new)[0]],
                ids[top_indices[is_new] - k],
                top_distances[is_new],
            )
            list_ids = pa.repeat(segment["list"][0], np.count_nonzero(is_new))
            yield pa.record_batch(
                [*hits, list_ids], ["query_id", "vec_id", "score", "list"]
            )

    return _select_top_k(
        index.segments.drop("blocks").mapInArrow(
            search_partition, f"{_HITS_SCHEMA}, list bigint"
        ),
        k,
    )


def _route_queries_to_segments(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int | None
) -> DataFrame:
    """Pair each query with its first-scan segments or, given ``n_probes``, the other segments of its nearest lists."""
    centroids = index.quantizer.centroids
    list_rows = index.list_rows
    list_segments = index.list_segments

    def route_query(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Both scans must see the same list order, so compute it per query rather than with a batched matrix product.
        list_ids = np.argsort(np.square(centroids - vector).sum(axis=1), kind="stable")
        row_counts = list_rows[list_ids]
        segment_counts = list_segments[list_ids]
        rows_needed = _FIRST_SCAN_ROWS * k - (np.cumsum(row_counts) - row_counts)
        n_first_scan = np.clip(
            -(-rows_needed * segment_counts // np.maximum(row_counts, 1)),
            0,
            segment_counts,
        )
        if n_probes is None:
            return np.repeat(list_ids, n_first_scan), concat_ranges(0, n_first_scan)
        n_second_scan = (segment_counts - n_first_scan)[:n_probes]
        return np.repeat(list_ids[:n_probes], n_second_scan), concat_ranges(
            n_first_scan[:n_probes], n_second_scan
        )

    @F.arrow_udf("array<struct<list: bigint, segment: bigint>>")
    def route_batch(vectors: pa.Array) -> pa.Array:
        list_ids, segment_ids = zip(
            *map(route_query, _to_matrix(vectors, centroids.shape[1])), strict=True
        )
        routes = pa.StructArray.from_arrays(
            [np.concatenate(list_ids), np.concatenate(segment_ids)], ["list", "segment"]
        )
        return RaggedArray.of_lengths(
            routes, np.array([len(row) for row in list_ids])
        ).to_lists()

    return queries.select(
        "query_id", "vector", "bound", F.inline(route_batch("vector"))
    )


def _scan_segments(
    index: VectorIndex, routed_queries: DataFrame, k: int, confidence: float
) -> DataFrame:
    """Return the ``k`` nearest vectors within the query's distance bound for each (query, segment) pair.

    Queries are salted by ``lane`` and hot segments are replicated per lane, which bounds both inputs of each task.
    """
    quantizer = index.quantizer
    dimensions = len(index.quantizer.origin)

    def scan_segment(segment: pa.Table, query_batch: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(segment) and len(query_batch):
            ids = RaggedArray.of_lists(segment["ids"]).values
            vectors = _to_matrix(segment["originals"], dimensions)
            blocks = RaggedArray.of_binary(
                segment["blocks"], np.float32
            ).values.reshape(-1, len(ids), BLOCK_DIMENSIONS)
            query_ids = query_batch["query_id"].to_numpy()
            bounds = query_batch["bound"].to_numpy()
            queries = _to_matrix(query_batch["vector"], dimensions)
            is_candidate = compute_candidate_mask(
                quantizer.column_blocks(queries), blocks, dimensions, bounds, confidence
            )
            is_candidate &= np.not_equal.outer(query_ids, ids)
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                distances = np.sqrt(
                    np.square(vectors[is_candidate[row]] - queries[row]).sum(axis=1)
                )
                top_k = np.argsort(distances, kind="stable")[:k]
                hits.append(
                    (
                        np.full(len(top_k), query_ids[row]),
                        ids[is_candidate[row]][top_k],
                        distances[top_k],
                    )
                )
        return pa.table(
            [np.concatenate(part) for part in zip(*hits, strict=True)],
            ["query_id", "vec_id", "score"],
        )

    join_keys = ["list", "segment"]
    salted_keys = ["list", "segment", "lane"]
    salt_counts = materialize(
        routed_queries.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / _QUERIES_PER_SCAN).alias("lanes")
        )
    )
    salt_counts = broadcast_if_small(salt_counts, 48)
    salted_queries = routed_queries.join(salt_counts, join_keys).withColumn(
        "lane", F.pmod(F.xxhash64("query_id"), "lanes")
    )
    replicas = index.segments.join(salt_counts, join_keys).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    replicas, salted_queries = (
        repartition_across_cores(df.drop("lanes"), *salted_keys).groupBy(*salted_keys)
        for df in (replicas, salted_queries)
    )
    return replicas.cogroup(salted_queries).applyInArrow(scan_segment, _HITS_SCHEMA)
