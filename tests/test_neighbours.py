"""Tests comparing the distributed k-nearest-neighbour search with a brute-force search."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabrisk.operators.kdtree import KdTree
from tabrisk.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    fit_cells,
    nearest_neighbours,
)
from tabrisk.queries.sampling import minority_neighbours, minority_neighbours_approx
from tabrisk.schemas import LABEL, MEASURES
from tabrisk.sources.tables import table_path
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = np.random.default_rng(5)
POINT_CLOUDS = {
    "ball": _random.normal(size=(4_500, 6)),
    "lattice_full_of_ties": _random.integers(0, 14, size=(4_000, 3)).astype(float),
    "a_third_on_one_spot": np.vstack(
        [_random.normal(size=(2_400, 4)), np.zeros((600, 4)), -np.zeros((600, 4))]
    ),
    "dense_knot_and_far_outliers": np.vstack(
        [
            _random.normal(size=(1_500, 3)) * 1e-9,
            _random.standard_cauchy(size=(1_500, 3)) ** 3,
        ]
    ),
    "on_a_line_with_a_constant_column": np.column_stack(
        [np.arange(2_500.0), np.full(2_500, 700.0)]
    ),
    "six_copies": np.ones((6, 2)),
    "seven_copies": np.ones((7, 2)),
    "fewer_than_k": _random.normal(size=(4, 2)),
    "alone": np.ones((1, 2)),
}


def brute_force_neighbours(ids, points, k=5):
    for query_id, point in zip(ids, points):
        distances = np.sqrt(
            sum((points[:, axis] - point[axis]) ** 2 for axis in range(points.shape[1]))
        )
        nearest = [
            idx for idx in np.lexsort((ids, distances))[: k + 1] if ids[idx] != query_id
        ][:k]
        for rank, idx in enumerate(nearest, 1):
            yield int(query_id), rank, int(ids[idx]), float(distances[idx])


def search(spark, points, **options):
    ids = np.random.default_rng(1).permutation(len(points)) * 3 - 100
    columns = [f"x{axis}" for axis in range(points.shape[1])]
    df = spark.createDataFrame(pd.DataFrame(points, columns=columns).assign(key=ids))
    return ids, nearest_neighbours(df, "key", columns, **options)


def read_defaulted_loans(data_dir):
    loans = pd.read_parquet(table_path(data_dir, "staged_loans"))
    valid_defaults = loans[
        (loans[LABEL] == 1) & np.isfinite(loans[list(MEASURES)]).all(axis=1)
    ]
    return valid_defaults["row_id"].to_numpy(), valid_defaults[list(MEASURES)].to_numpy(
        float
    )


def assert_min_recall(neighbours_df, ids, points):
    kth_distances = {
        query_id: distance
        for query_id, _, _, distance in brute_force_neighbours(ids, points)
    }
    coords = dict(zip(ids, points))
    pairs = sorted(neighbours_df.collect())
    assert [pair[:2] for pair in pairs] == [
        (query_id, rank) for query_id in sorted(ids) for rank in range(1, 6)
    ]
    assert pairs == sorted(
        pairs, key=lambda pair: (pair[0], pair.distance, pair.neighbour_id)
    )
    assert len(
        {
            (query_id, neighbour_id)
            for query_id, _, neighbour_id, _ in pairs
            if query_id != neighbour_id
        }
    ) == len(pairs)
    true_distances = [
        np.linalg.norm(coords[query_id] - coords[neighbour_id])
        for query_id, _, neighbour_id, _ in pairs
    ]
    assert np.allclose(
        [pair.distance for pair in pairs], true_distances, rtol=1e-12, atol=0
    )
    assert np.mean([pair.distance <= kth_distances[pair[0]] for pair in pairs]) >= 0.93


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force(spark, cloud):
    ids, neighbours_df = search(spark, POINT_CLOUDS[cloud])
    assert_rows(
        neighbours_df, brute_force_neighbours(ids, POINT_CLOUDS[cloud]), tolerance=0
    )


@pytest.mark.parametrize("cloud", ["a_third_on_one_spot", "alone"])
def test_with_points_includes_neighbour_coordinates(spark, cloud):
    ids, neighbours_df = search(spark, POINT_CLOUDS[cloud], with_points=True)
    coords = dict(zip(ids, POINT_CLOUDS[cloud].tolist()))
    expected = [
        (*pair, coords[pair[2]])
        for pair in brute_force_neighbours(ids, POINT_CLOUDS[cloud])
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == sorted(expected)


@pytest.mark.parametrize("with_points", [True, False])
def test_as_lists_returns_one_neighbour_list_per_row(spark, with_points):
    cloud = POINT_CLOUDS["a_third_on_one_spot"]
    ids, neighbours_df = search(spark, cloud, with_points=with_points, as_lists=True)
    coords = dict(zip(ids, cloud.tolist()))
    expected = {query_id: [] for query_id in ids}
    for query_id, _, neighbour_id, _ in brute_force_neighbours(ids, cloud):
        expected[query_id].append(
            (neighbour_id, *coords[neighbour_id]) if with_points else (neighbour_id,)
        )
    assert sorted(map(tuple, neighbours_df.collect())) == sorted(expected.items())


@pytest.mark.parametrize(
    "cloud", ["lattice_full_of_ties", "dense_knot_and_far_outliers"]
)
def test_small_sample_preserves_exact_results_and_cell_size_limit(spark, cloud):
    points = POINT_CLOUDS[cloud]
    limits = {"max_cell_points": 150, "max_sample": 12}
    ids, neighbours_df = search(spark, points, **limits)
    assert_rows(neighbours_df, brute_force_neighbours(ids, points), tolerance=0)
    points_df = spark.createDataFrame(
        zip(ids.tolist(), points.tolist()), "id bigint, point array<double>"
    )
    assert (
        np.bincount(
            fit_cells(points_df, len(ids), seed=1, **limits).leaf_of(ids, points)
        ).max()
        <= 150
    )


@pytest.mark.parametrize("k", [1, 70])
def test_search_supports_custom_k(spark, k):
    points = POINT_CLOUDS["lattice_full_of_ties"][:1_500]
    ids, neighbours_df = search(spark, points, k=k)
    assert_rows(neighbours_df, brute_force_neighbours(ids, points, k), tolerance=0)


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
def test_neighbours_among_defaulted_loans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(
        minority_neighbours(spark, data_dir),
        brute_force_neighbours(*read_defaulted_loans(data_dir)),
    )


@pytest.mark.parametrize(
    "cloud", ["ball", "lattice_full_of_ties", "dense_knot_and_far_outliers"]
)
def test_approximate_search_meets_min_recall(spark, cloud):
    ids, neighbours_df = search(
        spark, POINT_CLOUDS[cloud], reach=APPROXIMATE_RADIUS_FACTOR
    )
    assert_min_recall(neighbours_df, ids, POINT_CLOUDS[cloud])


def test_approximate_neighbours_among_defaulted_loans(spark, medium):
    neighbours_df = minority_neighbours_approx(spark, medium)
    assert_min_recall(neighbours_df, *read_defaulted_loans(medium))
    assert_rows(minority_neighbours_approx(spark, medium), neighbours_df)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=8, max_size=60
    ),
    st.integers(0, 5),
)
def test_kdtree_is_balanced_and_never_prunes_leaves_within_radius(coords, radius):
    points = np.array(coords, float)
    ids = np.arange(len(coords))
    tree = KdTree.fit(ids, points, depth=3)
    leaves = tree.leaf_of(ids, points)
    assert np.ptp(np.bincount(leaves, minlength=8)) <= 1

    visited = set(zip(*tree.leaves_near(points, np.full(len(ids), float(radius)))))
    query_ids, neighbour_ids = np.nonzero(
        np.linalg.norm(points[:, None] - points[None], axis=2) <= radius
    )
    assert set(zip(query_ids, leaves[neighbour_ids])) <= visited


@pytest.mark.parametrize(
    "cloud", ["ball", "dense_knot_and_far_outliers", "on_a_line_with_a_constant_column"]
)
def test_compact_cell_sizes_stay_within_bounds(cloud):
    points = POINT_CLOUDS[cloud]
    ids = np.arange(len(POINT_CLOUDS[cloud]))
    sizes = np.bincount(
        KdTree.fit_compact(ids, points, leaf_points=48).leaf_of(ids, points)
    )
    assert sizes.min() >= 4 and sizes.max() <= 48


def test_dense_cluster_queries_rarely_search_other_cells():
    points = np.random.default_rng(2).normal(size=(150_000, 4)) * [200, 40, 25, 0.5]
    points[:50_000, :3] = 0
    ids = np.arange(len(points))
    tree = KdTree.fit_compact(ids[::20], points[::20], leaf_points=48)
    cell_ids = tree.leaf_of(ids, points)
    query_ids = ids[:50_000:100]

    def get_fifth_neighbour_distance(idx):
        return np.sort(
            np.linalg.norm(points[cell_ids == cell_ids[idx]] - points[idx], axis=1)
        )[5]

    visits, _ = tree.leaves_near(
        points[query_ids],
        np.array([get_fifth_neighbour_distance(idx) for idx in query_ids]),
    )
    assert len(visits) < 1.1 * len(query_ids)
