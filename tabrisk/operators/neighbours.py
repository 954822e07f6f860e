"""K-nearest-neighbour search by Euclidean distance, without an all-pairs comparison.

1. Among rows with identical coordinates, only the ``k + 1`` with the smallest ids can be neighbours.
   The rest are excluded from the search, so additional duplicates add no search cost.
2. A k-d tree fitted on a bounded sample partitions the space into cells. Points are counted per cell, and
   executors split oversized cells until none remain. Spark shuffles the points by cell, and each cell
   runs a local nearest-neighbour search.
3. A point whose ``k``-th neighbour radius overlaps other cells is replicated to those cells only, and
   their candidates are merged with its local results.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.functions.draws import DEFAULT_SEED, random_fraction
from tabrisk.operators import kdtree
from tabrisk.operators.kdtree import KdTree, PointIndex
from tabrisk.operators.lookup import join_lookup
from tabrisk.workspace import checkpoint_dataframe

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_RADIUS_FACTOR = 1.0
APPROXIMATE_RADIUS_FACTOR = 0.5

MAX_CELL_POINTS = 262_144
MAX_SAMPLE_SIZE = 1_000_000

_TARGET_CELLS = 32
_MIN_CELL_POINTS = 1_024
_SAMPLE_PER_CELL = 48
# Target cell size stays below the maximum by this factor, so sampling error rarely produces an oversized cell.
_HEADROOM = 4


def _to_numpy(points: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-empty batch of points to an id array and a coordinate matrix."""
    table = pa.table(points)
    coordinates = table["point"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), coordinates.reshape(table.num_rows, -1)


def _to_list_array(
    rows: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def _build_candidate_lists(
    matches: tuple[np.ndarray, ...], row_count: int, cell: pa.Table, with_points: bool
) -> pa.ListArray:
    """Build each row's list of candidates from ``cell``. Coordinates are null unless ``with_points`` is set."""
    row_indices, ids, distances = matches
    point_indices = (
        pc.index_in(ids, cell["id"]) if with_points else pa.nulls(len(ids), pa.int32())
    )
    fields = [distances, ids, cell["point"].combine_chunks().take(point_indices)]
    return _to_list_array(
        row_indices,
        pa.StructArray.from_arrays(
            fields, ["distance", "neighbour_id", "neighbour_point"]
        ),
        row_count,
    )


_CELL_ASSIGNMENT_SCHEMA = "id bigint, point array<double>, cell bigint"
_SUBTREE_SCHEMA = "cell bigint, axes array<bigint>, cuts array<double>, cut_ids array<bigint>, links array<bigint>"
_CANDIDATES_FIELD = "found array<struct<distance: double, neighbour_id: bigint, neighbour_point: array<double>>>"


def _assign_cells(points: DataFrame, tree: KdTree) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(tree.leaf_of(*_to_numpy(batch))))

    return points.mapInArrow(assign_batches, _CELL_ASSIGNMENT_SCHEMA)


def _split_oversized_cells(
    assigned: DataFrame,
    oversized: DataFrame,
    target_cell_size: int,
    max_sample: int,
    random_value: Column,
) -> dict:
    """Fit a subtree for each oversized cell on the executors, using a bounded sample of the cell's points."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        num_leaves = min(
            2 * sample["count"][0].as_py() // target_cell_size, sample.num_rows
        )
        tree = KdTree.fit(*_to_numpy(sample), depth=num_leaves.bit_length() - 1)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                **{name: [values] for name, values in vars(tree).items()},
            }
        )

    sample_fraction = F.least(
        F.lit(_SAMPLE_PER_CELL / target_cell_size), max_sample / F.col("count")
    )
    samples = join_lookup(assigned, oversized, "cell").filter(
        F.col("count").isNotNull() & (random_value < sample_fraction)
    )
    subtrees = samples.groupBy("cell").applyInArrow(fit_subtree, _SUBTREE_SCHEMA)
    return {cell: KdTree(*map(np.array, nodes)) for cell, *nodes in subtrees.collect()}


def fit_cells(
    points: DataFrame, count: int, seed: int, max_cell_points: int, max_sample: int
) -> KdTree:
    """Fit a k-d tree on ``count`` rows of (id, point), with at most ``max_cell_points`` rows per leaf.

    No process holds more than about ``max_sample`` points in memory during fitting.
    """
    target_cell_size = min(
        max(count // _TARGET_CELLS, _MIN_CELL_POINTS), max_cell_points // _HEADROOM
    )
    sample_fraction = min(
        _SAMPLE_PER_CELL / target_cell_size, max_sample / max(count, 1)
    )
    sample = points.filter(
        random_fraction(["id"], seed, "cell sample") < sample_fraction
    ).toArrow()
    ids, coordinates = (
        _to_numpy(sample)
        if sample.num_rows
        else (np.empty(0, np.int64), np.empty((0, 0)))
    )
    tree = KdTree.fit_compact(ids, coordinates, _SAMPLE_PER_CELL)
    level = 0
    while count > max_cell_points:
        assigned = _assign_cells(points, tree)
        level = level + 1
        oversized = checkpoint_dataframe(
            assigned.groupBy("cell").count().filter(F.col("count") > max_cell_points)
        )
        if oversized.isEmpty():
            break
        random_value = random_fraction(["id"], seed, f"cell sample {level}")
        tree = tree.grafted(
            _split_oversized_cells(
                assigned, oversized, target_cell_size, max_sample, random_value
            )
        )
    return tree


def _search_own_cell(
    points: DataFrame, tree: KdTree, k: int, reach: float, with_points: bool
) -> DataFrame:
    """Return each point's cell, its nearest neighbours in that cell, and other cells that may hold closer ones."""

    def search_cell(cell: pa.Table) -> pa.Table:
        ids, coordinates = _to_numpy(cell)
        index = PointIndex(ids, coordinates, k)
        matches = row_indices, _, distances = index.nearest(
            ids, coordinates, index.leaf_radius(), reach
        )
        radius = np.where(np.bincount(row_indices, minlength=len(ids)) < k, np.inf, 0.0)
        np.maximum.at(radius, row_indices, distances)

        query_indices, nearby_cells = tree.leaves_near(coordinates, reach * radius)
        cross_cell_indices = np.flatnonzero(nearby_cells != cell["cell"][0].as_py())
        cross_cell_indices = cross_cell_indices[
            np.argsort(query_indices[cross_cell_indices])
        ]
        return (
            cell.append_column(
                "found", _build_candidate_lists(matches, len(ids), cell, with_points)
            )
            .append_column("radius", pa.array(radius))
            .append_column(
                "other_cells",
                _to_list_array(
                    query_indices[cross_cell_indices],
                    nearby_cells[cross_cell_indices],
                    len(ids),
                ),
            )
        )

    result_schema = f"{_CELL_ASSIGNMENT_SCHEMA}, {_CANDIDATES_FIELD}, radius double, other_cells array<bigint>"
    return (
        _assign_cells(points, tree)
        .groupBy("cell")
        .applyInArrow(search_cell, result_schema)
    )


def _search_other_cells(
    local_results: DataFrame, k: int, reach: float, with_points: bool
) -> DataFrame:
    """Search nearby cells for each boundary point. Returns a ``found`` list per (point, cell) pair with matches."""

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if queries.num_rows and cell.num_rows:
            index = PointIndex(*_to_numpy(cell), k)
            matches = index.nearest(
                *_to_numpy(queries), queries["radius"].to_numpy(), reach
            )
        return pa.table(
            {
                "id": queries["id"],
                "found": _build_candidate_lists(
                    matches, queries.num_rows, cell, with_points
                ),
            }
        )

    queries = local_results.select(
        F.explode("other_cells").alias("cell"), "id", "point", "radius"
    )
    cell_points = local_results.select("cell", "id", "point").toDF(
        "cell", "id", "point"
    )
    cogrouped = queries.groupBy("cell").cogroup(cell_points.groupBy("cell"))
    return cogrouped.applyInArrow(
        search_cell, f"id bigint, {_CANDIDATES_FIELD}"
    ).filter(F.size("found") > 0)


def _merge_candidates(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Shuffle by id and merge each point's ``candidates`` rows into a single list of the ``k`` nearest."""
    is_resolved = F.col("candidates").isNull()
    id_window = Window.partitionBy("id").orderBy(is_resolved)
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("candidates").over(full_window))), 1, k
    )
    merged = candidate_lists.withColumns(
        {
            "candidates": nearest,
            "kept": is_resolved | (F.row_number().over(id_window) == 1),
        }
    )
    return merged.filter("kept").drop("kept")


def _build_neighbour_lists(
    resolved: DataFrame, unresolved: DataFrame, k: int, columns: Sequence[str]
) -> DataFrame:
    """Return each point's ``neighbours``, partitioned by id. Resolved lists share the candidate merge's shuffle."""

    def project_neighbour(candidate: Column) -> Column:
        values = [
            candidate["neighbour_point"][axis].alias(name)
            for axis, name in enumerate(columns)
        ]
        return F.struct(candidate["neighbour_id"].alias("neighbour_id"), *values)

    resolved_lists = resolved.select(
        "id", F.transform("found", project_neighbour).alias("neighbours")
    )
    merged = _merge_candidates(
        resolved_lists.unionByName(unresolved, allowMissingColumns=True), k
    )
    return merged.select(
        "id",
        F.coalesce("neighbours", F.transform("candidates", project_neighbour)).alias(
            "neighbours"
        ),
    )


def _duplicate_point_candidates(
    points: DataFrame, numbered: DataFrame, k: int
) -> DataFrame:
    """Build ``found`` lists for the excluded duplicates from the first ``k`` rows with the same coordinates."""
    duplicate_groups = checkpoint_dataframe(
        numbered.filter(F.col("copy_no") > k).select("point", "first_ids")
    )
    excluded_duplicates = join_lookup(points, duplicate_groups, "point").filter(
        F.col("id") > F.array_max("first_ids")
    )
    neighbour_point = F.col("point").alias("neighbour_point")
    candidates = F.transform(
        F.slice("first_ids", 1, k),
        lambda neighbour_id: F.struct(
            F.lit(0.0).alias("distance"),
            neighbour_id.alias("neighbour_id"),
            neighbour_point,
        ),
    )
    return excluded_duplicates.select("id", candidates.alias("found"))


def nearest_neighbours(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 5,
    reach: float = EXACT_RADIUS_FACTOR,
    seed: int = DEFAULT_SEED,
    max_cell_points: int = MAX_CELL_POINTS,
    max_sample: int = MAX_SAMPLE_SIZE,
    with_points: bool = False,
    as_lists: bool = False,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours as ``key``, ``neighbour_rank``, ``neighbour_id``, ``distance``.

    ``key`` must be a unique integer and ``columns`` must hold finite numbers. Distance ties are broken by
    the smaller key. If there are fewer than ``k`` other rows, all are returned. ``with_points`` adds the
    neighbour's ``columns`` as the array ``neighbour_point``, which avoids a separate lookup.

    ``as_lists`` returns one row per ``key`` instead, with a ``neighbours`` array sorted nearest first. Each
    element has a ``neighbour_id`` and, if ``with_points`` is set, the neighbour's ``columns``. Joining this
    result on the key does not reshuffle it.

    With a ``reach`` of 1 the result is exact and independent of the seed. A smaller value searches only
    regions within that fraction of the current search radius. This is faster and misses few neighbours;
    the returned distances are exact either way. ``max_cell_points`` and ``max_sample`` bound memory
    usage; see ``fit_cells``.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError(
            "The search needs k of at least 1 and a reach above 0 and up to 1"
        )
    if min(max_cell_points, max_sample) < _HEADROOM:
        raise ValueError(f"Cells and samples need room for at least {_HEADROOM} points")
    point = F.array(*[column(name).cast("double") for name in columns])
    points = rows.select(column(key).cast("bigint").alias("id"), point.alias("point"))

    # Spark applies the row_number limit in each task before the shuffle, so duplicate points do not cause skew.
    point_window = (
        Window.partitionBy("point")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    capped_points = points.withColumn(
        "copy_no", F.row_number().over(point_window)
    ).filter(F.col("copy_no") <= k + 1)
    at_duplicate_limit = F.col("copy_no") > k
    numbered = checkpoint_dataframe(
        capped_points.withColumn(
            "first_ids",
            F.when(at_duplicate_limit, F.collect_list("id").over(point_window)),
        )
    )
    count, num_duplicate_groups = numbered.agg(
        F.count("*"), F.count_if(at_duplicate_limit)
    ).first()
    search_points = numbered.select("id", "point")

    tree = fit_cells(search_points, count, seed, max_cell_points, max_sample)
    local_results = checkpoint_dataframe(
        _search_own_cell(search_points, tree, k, reach, with_points)
    )
    is_boundary_point = F.size("other_cells") > 0
    cross_cell_results = _search_other_cells(local_results, k, reach, with_points)
    unresolved = (
        local_results.filter(is_boundary_point)
        .select("id", "found")
        .union(cross_cell_results)
        .toDF("id", "candidates")
    )
    resolved = local_results.filter(~is_boundary_point).select("id", "found")
    if num_duplicate_groups:
        resolved = resolved.union(_duplicate_point_candidates(points, numbered, k))
    if as_lists:
        return _build_neighbour_lists(
            resolved, unresolved, k, columns if with_points else []
        ).withColumnRenamed("id", key)
    neighbour_lists = resolved.union(_merge_candidates(unresolved, k))
    return neighbour_lists.select(
        "id", F.posexplode("found").alias("place", "neighbour")
    ).select(
        F.col("id").alias(key),
        (F.col("place") + 1).alias("neighbour_rank"),
        "neighbour.neighbour_id",
        "neighbour.distance",
        *(["neighbour.neighbour_point"] if with_points else []),
    )
