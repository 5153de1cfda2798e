"""Test top-k nearest-neighbour search against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KDTree
from hearthwatt.llm.nearest import WAVE_GROWTH, quantize, find_nearest_neighbours
from tests.compare import assert_rows
from tests.llm.texts import with_clashing_columns
from tests.small_tables import create_df


@pytest.mark.parametrize(
    ("metric", "shard_rows"),
    [
        (INNER_PRODUCT, 800),
        (EUCLIDEAN, 800),
        (INNER_PRODUCT, 3000 // (WAVE_GROWTH + 4)),
    ],
)
def test_sharded_search_matches_brute_force_with_ties(spark, metric, shard_rows):
    points = np.random.default_rng(1).integers(-6, 7, size=(3000, 4))
    points[::3] = points[0]
    vectors_df = create_df(
        spark, "vec_id long, vector array<long>", enumerate(points.tolist())
    )
    expected = []
    for query_id in range(0, 3000, 50):
        squared_distances = np.square(points - points[query_id]).sum(axis=1)
        scores = (
            points @ points[query_id] if metric == INNER_PRODUCT else -squared_distances
        )
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:5]
        expected += [
            (query_id, rank, n, int(scores[n])) for rank, n in enumerate(top_k, 1)
        ]
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, 5, metric, shard_rows=shard_rows, block_rows=25
    )
    assert_rows(neighbours_df, expected)


@settings(deadline=None, max_examples=150)
@given(
    metric=st.sampled_from([INNER_PRODUCT, EUCLIDEAN]),
    offsets=st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    centre=st.sampled_from([0, 2**24, 2**29]),
    k=st.integers(1, 8),
    leaf=st.sampled_from([1, 5, 64]),
)
def test_kd_tree_is_exact_beyond_double_precision(metric, offsets, centre, k, leaf):
    points = np.array(offsets) + centre
    ids = 10 - np.arange(len(offsets))
    expected = []
    for query_index, query in enumerate(points):
        squared_distances = np.square(points - query).sum(axis=1)
        distances = -(points @ query) if metric == INNER_PRODUCT else squared_distances
        candidates = np.delete(
            np.column_stack([distances, ids]), query_index, axis=0
        ).tolist()
        expected += [[query_index, *hit] for hit in sorted(candidates)[:k]]
    assert (
        KDTree(ids, points, metric, leaf).nearest(points, k, skip=ids).tolist()
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        *[(1, [1.0, -0.0001])] * 2,
        (2, [0.5]),
        (3, []),
        *enumerate(
            [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]], 4
        ),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_df(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = with_clashing_columns(
        embeddings_df.withColumn("vector", quantize("embedding"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), skip_own=False
    )
    assert_rows(
        neighbours_df, [(1, 1, 1, 1024**2 + 1), (1, 2, 2, 1024 * 512), (1, 3, 3, 0)]
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("spread", [1, 10_000])
def test_kd_tree_visits_few_leaves_and_prunes_by_kth_distance(metric, spread):
    points = np.random.default_rng(2).integers(spread, size=(8192, 2))
    tree = KDTree(np.arange(8192), points, metric, leaf=16)
    query = np.array([[700, 4000]])
    top_k = tree.nearest(query, 3)
    assert len(top_k) == 3 and tree.leaves_opened <= 8
    tree.leaves_opened = 0
    assert tree.nearest(query, 3, limits=(top_k[0, 1] - 10**9, 0)).tolist() == []
    assert tree.leaves_opened == 0
