"""Exact geospatial nearest-neighbour join.

A fixed grid compares each point with every nearby target, which scales quadratically as both
sides get denser. This index instead subdivides space into cubes recursively until each contains
only a few targets. Points traverse the levels through equi-joins, pruning cubes that cannot
contain a target closer than the best found so far, as in Fukunaga and Narendra's
branch-and-bound search (1975). The cost per point is logarithmic in the target density.
Both sides of each join are plain shuffles, so adaptive query execution can split skewed cubes.

Every level shuffles all targets, which is too expensive when they repeat for each hour. Grouped
targets are therefore shuffled only once, together with the points, into tiles keyed by region
and day. The search within a tile needs no further shuffle.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.geodesy import EQUATOR_RADIUS_MILES, cartesian, with_distance
from hazecast.functions.numbers import is_finite
from hazecast.operators.tiles import find_nearest_indices
from hazecast.sources.storage import materialize

_POINT_AXES = ("_px", "_py", "_pz")
_TARGET_AXES = ("_tx", "_ty", "_tz")

# Each level divides the cube edge length by this factor.
_SPLIT_FACTOR = 4
# Stop subdividing at this edge length (a fraction of a millimetre), even if over capacity.
_MIN_EDGE_MILES = 1e-7
# Tile edge as a multiple of the search radius, large enough that few targets are replicated.
_TILE_RANGES = 24


class NearestIndex:
    """Spatial index for finding the nearest target within ``miles`` of a point.

    If a ``group`` column is given, such as the hour, points only match targets in the same group.
    """

    def __init__(
        self,
        targets: DataFrame,
        position_cols: tuple[str, str],
        miles: float,
        cube_capacity: int = 32,
        group: str | None = None,
    ) -> None:
        self._columns = targets.columns
        self._position = position_cols
        self._miles = miles
        self._group = group
        self._targets = _with_cartesian_coords(targets, position_cols, _TARGET_AXES)
        if not group:
            self._targets = materialize(self._targets, "targets")
            self._edges = _compute_cube_edges(self._targets, 2 * miles, cube_capacity)

    def match(
        self,
        points: DataFrame,
        position_cols: tuple[str, str],
        group: str | None = None,
    ) -> DataFrame:
        """Left-join each point to its nearest target and add ``distance_mi``.

        The added columns are null if no target is in range or the point has no finite position.
        Ties are broken by the target columns in ascending order. Points must be distinct rows
        and must not share any column names with the targets.
        """
        match = F.struct("distance_mi", *self._columns)
        return (
            with_distance(
                self.candidates(points, position_cols, group),
                position_cols,
                self._position,
            )
            .select(
                *points.columns,
                F.when(F.col("distance_mi") < self._miles, match).alias("_to"),
            )
            .unionByName(points, allowMissingColumns=True)
            .groupBy(*points.columns)
            .agg(F.min("_to").alias("_to"))
            .select(
                *points.columns,
                *(f"_to.{name}" for name in (*self._columns, "distance_mi")),
            )
        )

    def candidates(
        self,
        points: DataFrame,
        position_cols: tuple[str, str],
        group: str | None = None,
    ) -> DataFrame:
        """Pair each point with a small set of candidate targets that includes its nearest."""
        if bool(group) != bool(self._group):
            raise ValueError("points and targets must both have a group, or neither")
        # Cubes are pruned by Euclidean distance. Surface distance exceeds it
        # by less than this factor.
        slack_factor = 1 + (self._miles / EQUATOR_RADIUS_MILES) ** 2
        if group:
            return self._candidates_in_tiles(points, position_cols, group, slack_factor)
        points_xyz = _with_cartesian_coords(points, position_cols, _POINT_AXES)
        candidate_cubes = _explode_nearby_cubes(
            points_xyz, _POINT_AXES, self._miles, 2 * self._miles
        )
        candidate_cubes = candidate_cubes.withColumn(
            "_reach", F.lit(float(self._miles))
        )
        for edge, child_edge in pairwise(self._edges):
            candidate_cubes = _refine_candidate_cubes(
                candidate_cubes,
                _build_subcubes(self._targets, edge, child_edge),
                points,
                slack_factor,
            )
        target_distance = _euclidean_norm(
            *(F.col(p) - F.col(t) for p, t in zip(_POINT_AXES, _TARGET_AXES))
        )
        targets_by_cube = self._targets.withColumn("_cube", _cube_id(self._edges[-1]))
        return candidate_cubes.join(targets_by_cube, "_cube").filter(
            target_distance <= F.col("_reach")
        )

    def _candidates_in_tiles(
        self,
        points: DataFrame,
        position_cols: tuple[str, str],
        group: str,
        slack_factor: float,
    ) -> DataFrame:
        """Find candidates in each point's tile, replicating targets to every tile in range."""
        miles = self._miles
        edge = _TILE_RANGES * self._miles
        tolerance = (miles * slack_factor + _MIN_EDGE_MILES) ** 2 - miles**2
        columns_by_side = points.columns, self._columns
        output_cols = [*points.columns, *self._columns]

        def assign_tiles(
            df: DataFrame, columns: list[str], group_col: str, is_point: bool
        ) -> DataFrame:
            is_timestamp = dict(df.dtypes)[group_col].startswith("timestamp")
            tile_id = F.xxhash64(
                "_cube",
                F.col(group_col).cast("date") if is_timestamp else F.col(group_col),
            )
            return df.filter(F.col(group_col).isNotNull()).select(
                *columns, tile_id.alias("_tile"), F.lit(is_point).alias("_is_point")
            )

        def match_tile(tile: pa.Table) -> pa.Table:
            matches = zip(
                columns_by_side,
                find_nearest_indices(tile, _POINT_AXES, miles, tolerance),
            )
            return pa.table(
                {
                    name: tile[name].take(indices)
                    for columns, indices in matches
                    for name in columns
                }
            )

        points_xyz = _with_cartesian_coords(
            points, position_cols, _POINT_AXES
        ).withColumn("_cube", _cube_id(edge, _POINT_AXES))
        targets = _explode_nearby_cubes(self._targets, _TARGET_AXES, miles, edge)
        combined = assign_tiles(points_xyz, points.columns, group, True).unionByName(
            assign_tiles(targets, self._columns, self._group, False),
            allowMissingColumns=True,
        )
        # Recompute the Cartesian coordinates after the shuffle to reduce shuffle size.
        coords = dict(
            zip(_POINT_AXES, cartesian(*map(F.coalesce, position_cols, self._position)))
        )
        return (
            combined.repartition("_tile")
            .withColumns(coords | {"_group": F.coalesce(group, self._group)})
            .groupBy("_tile")
            .applyInArrow(match_tile, combined.select(*output_cols).schema)
        )


def _with_cartesian_coords(
    df: DataFrame, position_cols: tuple[str, str], axes: tuple[str, ...]
) -> DataFrame:
    """Add Cartesian coordinate columns, dropping rows without a finite position.

    Rows are dropped by a generator because a filter would be pushed down with all its trigonometry.
    """
    lat, lon = map(F.col, position_cols)
    coords = F.when(
        is_finite(lat) & is_finite(lon), F.array(F.struct(*cartesian(lat, lon)))
    )
    return df.select("*", F.inline(coords).alias(*axes))


def _cube_id(edge: float, axes: tuple[str, ...] = _TARGET_AXES) -> Column:
    """Return the hashed ID of a row's cube. Hash collisions only add extra candidates."""
    return F.xxhash64(*(F.floor(F.col(axis) / edge) for axis in axes))


def _compute_cube_edges(
    targets: DataFrame, max_edge: float, capacity: int
) -> list[float]:
    """Return the edge length at each level, subdividing until no cube exceeds ``capacity``."""
    edges = [max_edge]
    while edges[-1] > _MIN_EDGE_MILES:
        overfull_cubes = (
            targets.groupBy(_cube_id(edges[-1]))
            .count()
            .filter(F.col("count") > capacity)
        )
        if overfull_cubes.isEmpty():
            break
        edges.append(edges[-1] / _SPLIT_FACTOR)
    return edges


def _explode_nearby_cubes(
    df: DataFrame, axes: tuple[str, ...], miles: float, edge: float
) -> DataFrame:
    """Replicate each row for every ``_cube`` within ``miles`` of it."""
    exploded = df
    for axis in axes:
        low, high = (
            F.floor((F.col(axis) + offset) / edge) for offset in (-miles, miles)
        )
        exploded = exploded.withColumn(f"{axis}_cube", F.explode(F.sequence(low, high)))
    cube_id = F.xxhash64(*(f"{axis}_cube" for axis in axes))
    return exploded.select(*df.columns, cube_id.alias("_cube"))


def _build_subcubes(targets: DataFrame, edge: float, child_edge: float) -> DataFrame:
    """Return each non-empty subcube with its targets' bounding box and a representative target."""
    return targets.groupBy(
        _cube_id(edge).alias("_cube"), _cube_id(child_edge).alias("_subcube")
    ).agg(
        F.array(*map(F.min, _TARGET_AXES)).alias("_low"),
        F.array(*map(F.max, _TARGET_AXES)).alias("_high"),
        F.min(F.array(*_TARGET_AXES)).alias("_member"),
    )


def _refine_candidate_cubes(
    candidate_cubes: DataFrame,
    subcubes: DataFrame,
    points: DataFrame,
    slack_factor: float,
) -> DataFrame:
    """Replace each point's cubes with the subcubes that may contain its nearest target."""
    low = F.col("_low")
    high = F.col("_high")
    representative = F.col("_member")
    axes = list(enumerate(map(F.col, _POINT_AXES)))
    box_distance = _euclidean_norm(
        *(F.greatest(low[i] - coord, coord - high[i], F.lit(0.0)) for i, coord in axes)
    )
    representative_distance = _euclidean_norm(
        *(representative[i] - coord for i, coord in axes)
    )
    upper_bound = F.least(
        "_reach", representative_distance * slack_factor + _MIN_EDGE_MILES
    )
    return (
        candidate_cubes.join(subcubes, "_cube")
        .filter(box_distance <= F.col("_reach"))
        .select(
            *points.columns,
            *_POINT_AXES,
            F.col("_subcube").alias("_cube"),
            box_distance.alias("_to_box"),
            F.min(upper_bound)
            .over(Window.partitionBy(*points.columns))
            .alias("_reach"),
        )
        .filter(F.col("_to_box") <= F.col("_reach"))
        .drop("_to_box")
    )


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)
