"""Test the block matrix nearest-neighbour join against a brute-force search."""

import math

import numpy as np
import pytest

from tabrisk.llm import queries, sql
from tabrisk.llm.nearest import Block, cosine_bounds, nearest_neighbours
from tests.llm.corpora import table
from tests.support import assert_matches_sql, assert_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
SMALL_BLOCKS = {"query_block_values": 300, "candidate_block_values": 900}


def brute_force_neighbours(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        similarities = {
            vec_id: np.dot(query, vector)
            / (math.sqrt(np.dot(query, query)) * math.sqrt(np.dot(vector, vector)))
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(
                similarities, key=lambda other_id: (-similarities[other_id], other_id)
            )[:k],
            1,
        ):
            yield query_id, rank, vec_id, float(similarities[vec_id])


def test_nearest_embeddings_matches_sql(spark, large):
    assert_matches_sql(
        queries.nearest_embeddings(spark, large), sql.NEAREST_EMBEDDINGS, large
    )


def test_matches_brute_force_across_blocks_with_ties_and_skew(spark, many_partitions):
    vectors = np.random.default_rng(1).integers(1, 4, size=(900, 6)).astype(float)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -300))
    result_df = nearest_neighbours(
        table(spark, rows[::7], EMBEDDING_SCHEMA),
        table(spark, rows * 2, EMBEDDING_SCHEMA),
        5,
        **SMALL_BLOCKS,
    )
    assert_rows(result_df, brute_force_neighbours(rows[::7], rows, 5), tolerance=0)


def test_ranks_neighbours_closer_than_quantisation_step(spark):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate((rng.normal(size=8) + 1e-3 * rng.normal(size=(300, 8))).tolist())
    )
    result_df = nearest_neighbours(
        table(spark, rows[:20], EMBEDDING_SCHEMA),
        table(spark, rows, EMBEDDING_SCHEMA),
        3,
        **SMALL_BLOCKS,
    )
    assert_rows(result_df, brute_force_neighbours(rows[:20], rows, 3))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [3.0, 4.0]),
        (2, [0.0, 1e300]),
        (3, [-1e-320, 0.0]),
        (3, [5e-324, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = table(
        spark,
        [*valid_rows, (None, [3.0, 4.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    expected = [
        (1, 1, 2, 0.8),
        (1, 2, 3, 0.6),
        (2, 1, 1, 0.8),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.6),
        (3, 2, 2, 0.0),
    ]
    assert_rows(nearest_neighbours(df, df, 5), expected)
    assert_rows(
        nearest_neighbours(df.filter("vec_id = 1"), df, 1, skip_own=False),
        [(1, 1, 1, 1.0)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = table(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert (
        nearest_neighbours(df, df.limit(0), 5)
        .union(nearest_neighbours(df.limit(0), df, 5))
        .isEmpty()
    )


@pytest.mark.parametrize("length", [1, 3, 64, 5_000])
def test_cosine_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(length).normal(size=(200, length))
    block = Block.quantised(np.arange(200), vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = cosine_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert (
        (lower <= unit_vectors @ unit_vectors.T).all()
        and (unit_vectors @ unit_vectors.T <= upper).all()
        and (upper - lower).max() < 0.06
    )
