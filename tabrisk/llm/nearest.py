"""Exact nearest-neighbour search by cosine similarity, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block) pair forms a
tile. Within a tile, the dot product of the int8-quantized vectors estimates each similarity with bounded error.
Only pairs whose upper bound reaches the query's k-th largest lower bound are rescored in double precision, so
pruning never drops a true neighbour. The per-tile top-k lists are then combined with a heap merge.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.arrays import list_array, positions_in_runs, run_offsets

QUERY_BLOCK_VALUES = 2**20
CANDIDATE_BLOCK_VALUES = 2**19
_MAX_QUANTIZED_VALUE = 127
_PRODUCT_BATCH_SIZE = 2**20
_MERGE_BATCH_SIZE = 2**14
# Allows for rounding error in the bounds themselves, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_RESULT_SCHEMA = pa.schema(
    [("query_id", "int64"), ("rank", "int32"), ("vec_id", "int64"), ("score", "double")]
)


class Block(NamedTuple):
    """Vectors of the same dimension. ``codes * steps`` approximates each unit vector to within ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantised(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        """Build a block by quantizing ``vectors`` to int8.

        Vectors are first scaled by a power of two, which prevents overflow when squaring and leaves cosine
        similarities exactly unchanged.
        """
        max_abs, exponents = np.frexp(np.abs(vectors).max(axis=1))
        vectors = np.ldexp(vectors, -exponents[:, None])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        codes = np.rint(vectors * (_MAX_QUANTIZED_VALUE / max_abs)[:, None]).astype(
            np.int8
        )
        steps = max_abs / _MAX_QUANTIZED_VALUE / norms
        errors = np.linalg.norm(
            vectors / norms[:, None] - codes * steps[:, None], axis=1
        )
        return cls(
            ids,
            vectors,
            norms,
            codes,
            steps.astype(np.float32),
            errors.astype(np.float32),
        )

    def rows(self, indices: slice | np.ndarray) -> "Block":
        """Return a block containing only the selected rows."""
        return Block(*(values[indices] for values in self))


def cosine_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's cosine similarity, using only the quantized vectors."""
    # NumPy's matrix multiplication is only fast for floats, so pick one that holds the integer products exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    estimates = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates *= np.outer(queries.steps, candidates.steps)
    margins = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - _ROUNDING_TOLERANCE
    )
    return estimates - margins, estimates + margins


def _prune_candidates(
    queries: Block, candidates: Block, k: int, skip_own: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that could be in a query's top ``k``. Candidates must be sorted by id."""
    lower, upper = cosine_bounds(queries, candidates)
    is_eligible = queries.ids[:, None] != candidates.ids if skip_own else np.True_
    lower_per_id = np.where(is_eligible, lower, -np.inf).take(
        run_offsets(candidates.ids)[:-1], axis=1
    )
    threshold = (
        np.partition(lower_per_id, -k, axis=1)[:, [-k]]
        if lower_per_id.shape[1] >= k
        else -np.inf
    )
    return np.nonzero((upper >= threshold) & is_eligible)


def _cosine_similarities(
    queries: Block, candidates: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(rows))
    chunk_size = max(_PRODUCT_BATCH_SIZE // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = (
            queries.vectors[rows[chunk]] * candidates.vectors[columns[chunk]]
        ).sum(axis=1)
    return dot_products / (queries.norms[rows] * candidates.norms[columns])


def _top_k_in_tile(
    queries: Block, candidates: Block, k: int, skip_own: bool
) -> pa.RecordBatch:
    rows, columns = _prune_candidates(queries, candidates, k, skip_own)
    scores = _cosine_similarities(queries, candidates, rows, columns)
    ids = candidates.ids[columns]
    group_starts = np.union1d(run_offsets(rows), run_offsets(ids))[:-1]
    rows = rows[group_starts]
    ids = ids[group_starts]
    scores = np.maximum.reduceat(scores, group_starts)
    top_k = np.lexsort((ids, -scores, rows))[positions_in_runs(rows) < k]
    offsets = run_offsets(rows[top_k])
    list_columns = {
        "ids": list_array(ids[top_k], offsets),
        "scores": list_array(scores[top_k], offsets),
    }
    return pa.record_batch(
        {"query_id": queries.ids[rows[top_k][offsets[:-1]]], **list_columns}
    )


def _build_block(table: pa.Table) -> Block:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return Block.quantised(table["id"].to_numpy(), values.reshape(table.num_rows, -1))


def _limit_duplicate_vectors(block: Block, limit: int) -> Block:
    """Keep the ``limit`` smallest ids per distinct vector and sort by id. Larger ids always lose the tie-break."""
    vector_bytes = block.vectors.view(f"V{block.vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    pairs, rows = np.unique(
        np.column_stack([group_ids, block.ids]), axis=0, return_index=True
    )
    rows = rows[positions_in_runs(pairs[:, 0]) < limit]
    return block.rows(rows[np.argsort(block.ids[rows])])


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results, retaining only the running top ``k``. Input must be sorted by query id."""

    def merge_neighbours(acc: list[tuple], neighbours: list[tuple]) -> list[tuple]:
        by_id: dict[int, tuple] = {}
        for entry in heapq.merge(
            acc, neighbours, key=lambda entry: (-entry[1], entry[0])
        ):
            by_id.setdefault(entry[0], entry)
        return list(by_id.values())[:k]

    tile_results = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    ranked = (
        (query_id, rank, *entry)
        for query_id, group in groupby(tile_results, itemgetter(0))
        for rank, entry in enumerate(
            reduce(
                merge_neighbours, (list(zip(ids, scores)) for _, ids, scores in group)
            ),
            1,
        )
    )
    while rows := list(islice(ranked, _MERGE_BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*rows))), _RESULT_SCHEMA)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    # Spark sorts NaN above infinity, so the maximum absolute value detects NaN, infinity and zero vectors.
    max_abs = F.greatest(
        F.array_max("vector").cast("double"), -F.array_min("vector").cast("double")
    )
    has_no_nulls = ~F.exists("vector", lambda value: value.isNull())
    return vectors.filter(
        F.col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _count_blocks(df: DataFrame, block_values: int) -> int:
    return math.ceil((df.agg(F.sum(F.size("vector"))).first()[0] or 1) / block_values)


def _assign_tiles(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    other_block_column: str,
    n_other_blocks: int,
):
    """Deduplicate rows, hash them into blocks, replicate them for each block of the other side and group by tile."""
    replicated = df.distinct().select(
        "*",
        F.size("vector").alias("length"),
        F.pmod(F.xxhash64("id", "vector"), n_blocks).cast("int").alias(block_column),
        F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
            other_block_column
        ),
    )
    return replicated.groupBy("length", "query_block", "candidate_block")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = True,
    query_block_values: int = QUERY_BLOCK_VALUES,
    candidate_block_values: int = CANDIDATE_BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` nearest candidates for each query as (query_id, rank, vec_id, score) rows.

    ``score`` is the double-precision cosine similarity of the original vectors; ties go to the smaller id.
    ``skip_own`` excludes candidates with the same id as the query. Rows are dropped if the id is null, or if
    the vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different
    dimensions are not compared. Rows that share an id are treated as one item, using the highest score.
    Other columns are ignored. The result is empty if either input is empty.

    ``query_block_values`` and ``candidate_block_values`` set the approximate number of vector components
    per block, which bounds memory use per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    n_query_blocks = _count_blocks(queries, query_block_values)
    n_candidate_blocks = _count_blocks(candidates, candidate_block_values)

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not candidate_rows.num_rows:
            return pa.table({})
        query_block = _build_block(query_rows)
        candidate_block = _limit_duplicate_vectors(_build_block(candidate_rows), k + 1)
        step = max(_PRODUCT_BATCH_SIZE // len(candidate_block.ids), 1)
        chunks = (
            query_block.rows(slice(start, start + step))
            for start in range(0, len(query_block.ids), step)
        )
        return pa.Table.from_batches(
            [_top_k_in_tile(chunk, candidate_block, k, skip_own) for chunk in chunks]
        )

    tiles = _assign_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).cogroup(
        _assign_tiles(
            candidates,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        )
    )
    tile_results = tiles.applyInArrow(
        search_tile, "query_id long, ids array<long>, scores array<double>"
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )
