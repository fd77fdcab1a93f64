"""K-nearest-neighbour search implemented as two equi-joins on KD-tree cells.

The first join matches each query with the points in its home cell, which gives an upper bound on the search
radius. The second matches it only with the other cells within that radius, so the result is exact.
The number of cells within the radius grows with the dataset, so the approximate search probes only
a fixed number of the nearest cells to keep the cost per row constant.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.blocks import Shared, as_matrix
from scoreloom.operators.core.frames import (
    map_concurrently,
    materialize_summary,
    small_frame,
)
from scoreloom.operators.neighbours.cells import (
    ROWS_PER_CELL,
    KDTree,
    build_kd_tree,
    with_cell,
)
from scoreloom.sources.workspace import checkpoint

METRIC_POWERS = {"euclidean": 2, "manhattan": 1}
NUM_PROBES = 12

_PAIRS_PER_BATCH = 2**18
_MATCH_SCHEMA = "distance double, neighbour_id bigint, neighbour_target int"


class _SearchConfig(NamedTuple):
    k: int
    power: int
    skip_self: bool
    with_features: bool


class _Matches(NamedTuple):
    """Indices of queries and their nearest points, sorted by query and then by distance."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray
    rank: np.ndarray


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, top_k: int, power: int
) -> Iterator[tuple]:
    """Yield candidate index pairs for each query's ``top_k`` neighbours, using fast distances with a rounding tolerance."""
    centre = np.median(points, axis=0)
    queries, points = queries - centre, points - centre
    query_norms = (queries**2).sum(axis=1) if power == 2 else np.zeros(len(queries))
    augmented_points = np.vstack(
        [-2 * points.T, (points**2).sum(axis=1), np.ones(len(points))]
    )
    batch_size = max(_PAIRS_PER_BATCH // len(points), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        if power == 2:
            approx_distances = (
                np.column_stack(
                    [queries[batch], np.ones(len(queries[batch])), query_norms[batch]]
                )
                @ augmented_points
            )
        else:
            approx_distances = sum(
                np.abs(query_col[:, None] - point_col)
                for query_col, point_col in zip(queries[batch].T, points.T)
            )
        thresholds = radii[batch] ** power
        if len(points) > top_k and np.isinf(thresholds).any():
            thresholds = np.minimum(
                thresholds,
                np.abs(np.partition(approx_distances, top_k - 1, axis=1)[:, top_k - 1]),
            )
        pair_indices = np.flatnonzero(
            approx_distances
            <= (thresholds * (1 + 1e-9) + 1e-12 * query_norms[batch])[:, None]
        )
        yield start + pair_indices // len(points), pair_indices % len(points)


def _get_eligible_indices(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the indices of eligible neighbours, keeping the ``max_copies`` lowest ids among duplicate points."""
    order = np.lexsort(
        (ids, np.einsum("pf,f->p", vectors, np.cos(np.arange(vectors.shape[1]))))
    )
    is_first = np.append(True, np.diff(vectors[order], axis=0).any(axis=1))
    positions = np.arange(len(order))
    return order[positions - np.maximum.accumulate(positions * is_first) < max_copies]


def _find_k_nearest(
    queries: pa.Table, points: pa.Table, config: _SearchConfig
) -> _Matches:
    """Find up to ``k`` nearest points within each query's ``radius``, ordered by exact distance and then id."""
    k, power, skip_self, _ = config
    query_vectors = as_matrix(queries["features"])
    point_vectors = as_matrix(points["features"])
    query_ids = queries["row_id"].to_numpy()
    point_ids = points["row_id"].to_numpy()
    eligible = _get_eligible_indices(point_vectors, point_ids, k + skip_self)
    radii = queries["radius"].to_numpy()
    batch_matches = []
    for query_idx, candidate_idx in _find_candidate_pairs(
        query_vectors, point_vectors[eligible], radii, k + skip_self, power
    ):
        point_idx = eligible[candidate_idx]
        if skip_self:
            not_self = query_ids[query_idx] != point_ids[point_idx]
            query_idx = query_idx[not_self]
            point_idx = point_idx[not_self]
        distance = np.linalg.norm(
            query_vectors[query_idx] - point_vectors[point_idx], ord=power, axis=1
        )
        order = np.lexsort((point_ids[point_idx], distance, query_idx))
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        top_k_idx = order[rank <= k]
        batch_matches.append(
            (
                query_idx[top_k_idx],
                point_idx[top_k_idx],
                distance[top_k_idx],
                rank[rank <= k],
            )
        )
    return _Matches(*map(np.concatenate, zip(*batch_matches)))


def _build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def _search_tile(
    queries: pa.Table, points: pa.Table, config: _SearchConfig
) -> pa.Table:
    """Return each query's ``matches`` in this tile and ``radius``, an upper bound on its k-th neighbour distance."""
    if queries.num_rows and points.num_rows:
        nearest = _find_k_nearest(queries, points, config)
    else:
        nearest = _Matches(
            np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int)
        )
    radius = np.full(queries.num_rows, np.inf)
    is_kth = nearest.rank == config.k
    radius[nearest.query[is_kth]] = nearest.distance[is_kth]
    column_aliases = {"row_id": "neighbour_id", "target": "neighbour_target"}
    if config.with_features:
        column_aliases["features"] = "neighbour_features"
    columns = [
        points[column].take(nearest.point).combine_chunks() for column in column_aliases
    ]
    matches = pa.StructArray.from_arrays(
        [nearest.distance, *columns], ["distance", *column_aliases.values()]
    )
    match_lists = _build_list_array(nearest.query, matches, queries.num_rows)
    return pa.table(
        {
            "row_id": queries["row_id"],
            "target": queries["target"],
            "matches": match_lists,
            "radius": radius,
        }
    )


def _find_cells_to_probe(
    vectors: np.ndarray,
    radii: np.ndarray,
    home_cell: int,
    tree: KDTree,
    probes: int | None,
) -> pa.Array:
    probe_lists, batch_size = [], 256
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        query_idx, cells = tree.within(vectors[batch], radii[batch], probes)
        probe_lists.append(
            _build_list_array(
                query_idx[cells != home_cell],
                pa.array(cells[cells != home_cell]),
                len(vectors[batch]),
            )
        )
    return pa.concat_arrays(probe_lists)


def _find_skewed_cells(df: DataFrame, rows_per_tile: int) -> DataFrame:
    """Return the cells exceeding ``rows_per_tile`` rows and how many ``parts`` each needs. The cell count is bounded."""
    return (
        df.groupBy("cell")
        .agg(*aliased_columns(parts=f"int(ceil(count(*) / {rows_per_tile}))"))
        .where("parts > 1")
    )


def _limit_duplicate_points(
    points: DataFrame, skewed_cells: DataFrame, max_copies: int
) -> DataFrame:
    """Keep only the ``max_copies`` lowest ids of each group of duplicate points in skewed cells.

    Spark also applies this limit before the shuffle, so a large group of duplicates never ends up in a single task.
    """
    copy_no = "row_number() OVER (PARTITION BY xxhash64(features), features ORDER BY row_id) AS copy_no"
    capped_df = (
        points.join(F.broadcast(skewed_cells), "cell", "semi")
        .selectExpr("*", copy_no)
        .where(f"copy_no <= {max_copies}")
    )
    return points.join(F.broadcast(skewed_cells), "cell", "anti").unionByName(
        capped_df.drop("copy_no")
    )


def _cogroup_tiles(
    queries: DataFrame,
    query_parts: DataFrame,
    points: DataFrame,
    point_parts: DataFrame,
) -> PandasCogroupedOps:
    """Cogroup queries and points by cell, salting each side's skewed cells and replicating the other side per salt."""

    def salt_and_group(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(
                F.broadcast(query_parts.toDF("cell", "query_parts")), "cell", "left"
            )
            .join(F.broadcast(point_parts.toDF("cell", "point_parts")), "cell", "left")
            .selectExpr(
                *df.columns,
                f"pmod(hash(row_id), coalesce({side}_parts, 1)) AS {side}_part",
                f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
            )
            .groupBy("cell", "query_part", "point_part")
        )

    return salt_and_group(queries, "query", "point").cogroup(
        salt_and_group(points, "point", "query")
    )


def nearest_neighbours(
    points: DataFrame,
    k: int,
    queries: DataFrame | None = None,
    slack: float = 0.0,
    metric: str = "euclidean",
    with_features: bool = False,
    rows_per_cell: int = ROWS_PER_CELL,
    probes: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest points to each query or, if ``queries`` is omitted, to each point excluding itself.

    Both inputs must have a unique ``row_id``, finite ``features`` and a ``target``. The result has the
    query's ``row_id`` and ``target`` with ``neighbour_rank, neighbour_id, neighbour_target, distance``
    and, if ``with_features`` is set, ``neighbour_features``. Ties are broken by the lower id.

    ``slack`` prunes cells that could reduce a neighbour distance by at most a factor of ``1 + slack``.
    ``probes`` limits the number of cells searched per query, including its home cell. With either
    option, reported distances stay exact, most true neighbours are found, and far less data is shuffled.
    """
    spark = points.sparkSession
    config = _SearchConfig(k, METRIC_POWERS[metric], queries is None, with_features)
    match_schema = (
        f"{_MATCH_SCHEMA}, neighbour_features array<double>"
        if with_features
        else _MATCH_SCHEMA
    )
    result_schema = f"row_id bigint, target int, matches array<struct<{match_schema}>>"
    tree = build_kd_tree(points, config.power, rows_per_cell)
    if tree is None:
        return small_frame(
            spark, [], f"row_id bigint, target int, {match_schema}, neighbour_rank int"
        )
    broadcast_tree = Shared(spark, tree)
    rows_per_tile = 4 * rows_per_cell

    def assign_cells(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        df = df.selectExpr(
            "bigint(row_id) AS row_id", "features", "int(target) AS target"
        )
        assigned_df = checkpoint(with_cell(df, broadcast_tree))
        return assigned_df, materialize_summary(
            _find_skewed_cells(assigned_df, rows_per_tile)
        )

    join_sides = map_concurrently(
        spark, assign_cells, [points] if config.skip_self else [points, queries]
    )
    (points, point_parts), (queries, query_parts) = join_sides[0], join_sides[-1]
    if not point_parts.isEmpty():
        points = checkpoint(
            _limit_duplicate_points(points, point_parts, k + config.skip_self)
        )
        point_parts = materialize_summary(_find_skewed_cells(points, rows_per_tile))

    def search_home_cell(key: tuple, queries: pa.Table, points: pa.Table) -> pa.Table:
        result = _search_tile(queries, points, config)
        home_cell, _, point_part = (scalar.as_py() for scalar in key)
        cells_to_probe = pa.nulls(queries.num_rows, pa.list_(pa.int32()))
        if point_part == 0 and queries.num_rows:
            search_radii = result["radius"].to_numpy() / (1 + slack)
            cells_to_probe = _find_cells_to_probe(
                as_matrix(queries["features"]),
                search_radii,
                home_cell,
                broadcast_tree.value,
                probes,
            )
        return result.append_column("features", queries["features"]).append_column(
            "visits", cells_to_probe
        )

    def search_probed_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
        result = _search_tile(queries, points, config).drop_columns("radius")
        return result.filter(pc.greater(pc.list_value_length(result["matches"]), 0))

    # Re-alias every column to avoid ambiguous self-join references when the queries are the points themselves.
    queries = queries.select(
        *aliased_columns(
            {column: column for column in queries.columns}, radius="double('inf')"
        )
    )
    matches_df = _cogroup_tiles(queries, query_parts, points, point_parts).applyInArrow(
        search_home_cell,
        f"{result_schema}, radius double, features array<double>, visits array<int>",
    )
    if tree.depth:
        matches_df = checkpoint(matches_df)
        probe_queries = matches_df.selectExpr(
            "row_id", "features", "target", "radius", "explode(visits) AS cell"
        )
        tiles = _cogroup_tiles(
            probe_queries,
            _find_skewed_cells(probe_queries, rows_per_tile),
            points,
            point_parts,
        )
        matches_df = matches_df.select("row_id", "target", "matches").union(
            tiles.applyInArrow(search_probed_cell, result_schema)
        )
    rank_expr = "row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id) AS neighbour_rank"
    return (
        matches_df.selectExpr("row_id", "target", "inline(matches)")
        .selectExpr("*", rank_expr)
        .where(f"neighbour_rank <= {k}")
    )
