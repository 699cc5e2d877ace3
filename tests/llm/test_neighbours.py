"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from guestlist.llm.dimension_scan import fit_quantizer, compute_candidate_mask
from guestlist.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    ids, embeddings = zip(*rows, strict=True)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def test_scan_prunes_distant_candidates_and_keeps_near_neighbours():
    points = np.random.default_rng(1).standard_normal((2_000, 100)) * np.geomspace(
        5, 0.1, 100
    )
    distances = np.linalg.norm(points[:50, None] - points, axis=2)
    bounds = np.sort(distances)[:, 10]
    blocks = fit_quantizer(points, 4).column_blocks(points)
    is_near = distances <= bounds[:, None]
    is_candidate = compute_candidate_mask(blocks[:, :50], blocks, 100, bounds, 2.1)
    assert is_candidate[is_near].mean() > 0.99 and is_candidate[~is_near].mean() < 0.001
    assert (
        compute_candidate_mask(blocks[:2, :50], blocks[:2], 100, bounds, 2.1).mean()
        < 0.5
    )


def test_recall_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.standard_normal((30, 24))[np.arange(4_500) % 30]
        + rng.standard_normal((4_500, 24))
    ).astype("f")
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points))
    index = build_index(vectors, sample_rows=1_000, segment_rows=200)
    assert index.segments.selectExpr(
        "sum(size(ids))", "max(size(ids)) < 300"
    ).first() == (4_500, True)

    neighbours = find_nearest_neighbours(
        index, vectors.where("vec_id % 50 = 0")
    ).toPandas()
    recalls = []
    for query_id, hits in neighbours.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = math.inf
        expected_ids = np.argsort(distances, kind="stable")[:10].tolist()
        assert hits.score.tolist() == pytest.approx(
            sorted(distances[hits.vec_id]), rel=1e-12
        )
        assert query_id % 3 or hits.vec_id.tolist() == expected_ids
        recalls += [hits.vec_id.isin(expected_ids).mean()] * bool(query_id % 3)
    assert len(neighbours) == 900 and np.mean(recalls) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 3]),
        (3, [1, -3]),
        (3, [7, 7]),
        (4, [2.0**127, 2.0**127]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    index = build_index(vectors)
    queries = vectors.where("vec_id NOT IN (2, 3, 4)")
    neighbours = find_nearest_neighbours(index, queries)
    assert_same_rows(
        neighbours, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 2.0**127.5)]
    )
    assert measure_recall(
        index, queries, neighbours.where("rank > 1")
    ) == pytest.approx(2 / 3)


@pytest.mark.parametrize(
    "rows",
    [[(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["none", "one", "no query"],
)
def test_returns_no_rows_without_neighbours_or_queries(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert (
        find_nearest_neighbours(
            build_index(vectors), vectors.where("vec_id = 0")
        ).collect()
        == []
    )
