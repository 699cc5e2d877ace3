"""Fixed-radius neighbor search that avoids all-pairs comparisons in dense areas.

Points are assigned to a grid in Earth-centered coordinates, which avoids special cases at the antimeridian and
the poles, and each cell is summarized by the bounding box of its points. Box pairs outside the search radius
are pruned, and sparse pairs are compared point by point. Dense pairs are passed to a callback, which can
often resolve them from the bounding boxes alone. Unresolved pairs are refined at a finer grid level; the cell
side length halves with each level.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.functions.geo import arc_to_chord_km
from guestlist.operators.combine import join_skewed, union_all
from guestlist.session import pairs_per_block

# At this level a cell's diagonal is just below the search radius, so all points in a cell are neighbors.
CLIQUE_LEVEL = 3

_ROOT_CELL_SIZE_FACTOR = 2**CLIQUE_LEVEL * 0.999 / math.sqrt(3)
_MAX_LEVEL = 40
_SPATIAL_AXES = ("x", "y", "z")

CellPairResolver = Callable[[DataFrame, DataFrame], DataFrame]


class ProximityGrid:
    """Grid index for finding neighbors: points that share a ``scope`` and lie within ``km`` and, if given, ``within_ms``.

    Points need ``scope``, the ``x``, ``y`` and ``z`` from `guestlist.functions.geo.to_cartesian`, and a time ``t``
    if ``within_ms`` is given. Other columns are allowed. Each bounding box has its ``cell``, its point count
    ``size``, its corners, and a column for each named aggregate in ``summaries``.
    """

    def __init__(
        self, km: float, within_ms: int | None = None, summaries: Sequence[Column] = ()
    ):
        self._chord = arc_to_chord_km(km)
        self._reach = dict.fromkeys(_SPATIAL_AXES, self._chord) | (
            {} if within_ms is None else {"t": within_ms}
        )
        self._summaries = summaries
        if min(self._reach.values()) <= 0:
            raise ValueError("the reach must be positive")

    def cell(self, level: int, corner_prefix: str = "") -> Column:
        """Return the ``cell`` key of a point, or of a bounding box when ``corner_prefix="low_"``."""
        indexes = ", ".join(
            f"{self._index(corner_prefix + axis, axis, level)} AS {axis}"
            for axis in self._reach
        )
        return F.expr(f"struct(scope, {indexes}) AS cell")

    def search(
        self,
        points: DataFrame,
        level: int = 0,
        wanted: Column | None = None,
        settle: CellPairResolver | None = None,
    ) -> DataFrame:
        """Return the neighbor pairs not resolved by ``settle``, as ``p_*``, ``q_*`` and their distance ``chord``.

        The search reads ``points`` several times. It starts with the box pairs (``a_*``, ``b_*``) at ``level``
        that match the ``wanted`` predicate. At each level, the ``settle`` callback receives the dense pairs and
        the points with their ``cell``, and returns the pairs that need further refinement.

        Each dense pair has the minimum and maximum distance between its boxes as ``gap`` and ``span``.
        ``in_time`` is true if all its point pairs are within the time limit, and ``whole`` if they are within
        both the time and distance limits. ``was_whole``, also present on point pairs, marks pairs that were
        already passed to ``settle`` as part of a ``whole`` pair.
        """
        indexed_points = points.withColumn("cell", self.cell(level))
        boxes = self._boxes(indexed_points)
        pairs = self._first_pairs(boxes).where(
            F.lit(True) if wanted is None else wanted
        )
        exceeds_block = F.col("a_size").cast("double") * F.col(
            "b_size"
        ) > pairs_per_block(points.sparkSession)
        results = []
        while True:
            is_dense = (exceeds_block & F.lit(level < _MAX_LEVEL)).alias("is_crowded")
            candidates = pairs.where(self._is_near(self._gaps()))
            cell_pairs = materialize(
                candidates.select("a_cell", "b_cell", "was_whole", is_dense)
            )
            sparse_pairs = cell_pairs.where("NOT is_crowded")
            dense_pairs = cell_pairs.where("is_crowded")
            if dense_pairs.isEmpty():
                return union_all(
                    [*results, self._point_pairs(sparse_pairs, indexed_points)]
                )
            results.append(
                self._point_pairs(
                    sparse_pairs, _filter_points_in_cells(sparse_pairs, indexed_points)
                )
            )
            dense_pairs = self._measured(dense_pairs, boxes)
            unresolved = (
                materialize(settle(dense_pairs, indexed_points))
                if settle
                else dense_pairs
            )
            next_level = self._finer_level(unresolved, level)
            if next_level is None:
                return union_all(results)
            indexed_points = materialize(
                _filter_points_in_cells(unresolved, indexed_points).withColumn(
                    "cell", self.cell(next_level)
                )
            )
            boxes = self._boxes(indexed_points)
            pairs = self._inner_pairs(unresolved, level, boxes)
            level = next_level

    def _side(self, axis: str, level: int) -> float:
        return _ROOT_CELL_SIZE_FACTOR * self._reach[axis] / 2**level

    def _index(self, position: str, axis: str, level: int) -> str:
        return f"floor(({position}) / {self._side(axis, level)!r}D)"

    def _boxes(self, indexed_points: DataFrame) -> DataFrame:
        lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in self._reach)
        upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in self._reach)
        size = F.count("*").alias("size")
        return materialize(
            indexed_points.groupBy("cell", "scope").agg(
                size, *lower_bounds, *upper_bounds, *self._summaries
            )
        )

    def _first_pairs(self, boxes: DataFrame) -> DataFrame:
        """Join each box to the boxes in the top-level cells that overlap its search range."""
        probes = _prefix_columns(boxes, "a").withColumn("scope", F.col("a_scope"))
        for axis, radius in self._reach.items():
            first_index = self._index(f"a_low_{axis} - {radius!r}D", axis, 0)
            last_index = self._index(f"a_high_{axis} + {radius!r}D", axis, 0)
            probes = probes.selectExpr(
                "*", f"explode(sequence({first_index}, {last_index})) AS {axis}"
            )
        targets = _prefix_columns(
            boxes.withColumn("top", self.cell(0, "low_")), "b"
        ).select("*", "b_top.*")
        return probes.join(targets, ["scope", *self._reach]).withColumn(
            "was_whole", F.lit(False)
        )

    def _measured(self, cell_pairs: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join cell pairs to their bounding boxes and add bounds on the distance between their points."""
        pairs = cell_pairs.join(_prefix_columns(boxes, "a"), "a_cell").join(
            _prefix_columns(boxes, "b"), "b_cell"
        )
        max_offsets = {
            x: f"greatest(a_high_{x} - b_low_{x}, b_high_{x} - a_low_{x})"
            for x in self._reach
        }
        return materialize(
            pairs.selectExpr(
                "*",
                f"sqrt({_squared_length(self._gaps())}) AS gap",
                f"sqrt({_squared_length(max_offsets)}) AS span",
                f"{self._is_in_time(max_offsets)} AS in_time",
                f"{self._is_near(max_offsets)} AS whole",
            )
        )

    def _finer_level(self, pairs: DataFrame, level: int) -> int | None:
        """Return the next level whose cells are smaller than the largest box, or None if there are no pairs."""
        extents = (
            f"({box}_high_{x} - {box}_low_{x}) / {self._side(x, 0)!r}D"
            for box in "ab"
            for x in self._reach
        )
        max_extent = pairs.selectExpr(f"max(greatest({', '.join(extents)}))").first()[0]
        if max_extent is None:
            return None
        return max(level + 1, math.ceil(-math.log2(max(max_extent, 0.5**_MAX_LEVEL))))

    def _inner_pairs(
        self, pairs: DataFrame, level: int, finer_boxes: DataFrame
    ) -> DataFrame:
        """Expand box pairs at ``level`` into the pairs of their child boxes."""
        children = finer_boxes.withColumn("outer", self.cell(level, "low_"))
        parents = pairs.selectExpr(
            "a_cell AS a_outer", "b_cell AS b_outer", "whole AS was_whole"
        )
        return parents.join(_prefix_columns(children, "a"), "a_outer").join(
            _prefix_columns(children, "b"), "b_outer"
        )

    def _point_pairs(
        self, cell_pairs: DataFrame, indexed_points: DataFrame
    ) -> DataFrame:
        """Compare cell pairs point by point. The second join dominates the cost, so repartition across all cores."""
        cells = cell_pairs.selectExpr(
            "a_cell AS p_cell", "b_cell AS q_cell", "was_whole"
        )
        probes = repartition_across_cores(
            cells.join(_prefix_columns(indexed_points, "p"), "p_cell"), "q_cell"
        )
        candidates = probes.join(
            _prefix_columns(indexed_points, "q").hint("merge"), "q_cell"
        )
        offsets = {axis: f"abs(p_{axis} - q_{axis})" for axis in self._reach}
        return candidates.where(self._is_near(offsets)).selectExpr(
            "*", f"sqrt({_squared_length(offsets)}) AS chord"
        )

    def _gaps(self) -> dict[str, str]:
        return {
            x: f"greatest(a_low_{x} - b_high_{x}, b_low_{x} - a_high_{x}, 0)"
            for x in self._reach
        }

    def _is_near(self, offsets: dict[str, str]) -> str:
        return f"{self._is_in_time(offsets)} AND {_squared_length(offsets)} <= {self._chord**2!r}D"

    def _is_in_time(self, offsets: dict[str, str]) -> str:
        return f"{offsets['t']} <= {self._reach['t']}" if "t" in offsets else "true"


def build_proximity_edges(points: DataFrame, km: float) -> DataFrame:
    """Build edges (``a``, ``b``) that connect ``node`` values reachable from each other in hops of at most ``km``.

    All points in a `CLIQUE_LEVEL` cell are neighbors, so each is linked to the cell's minimum node, its hub, and
    one edge between hubs is enough to connect two cells. The edge count is therefore linear in the point count.
    """
    grid = ProximityGrid(km, summaries=[F.min("hub").alias("hub")])
    indexed_points = points.select(
        "node", "scope", *_SPATIAL_AXES, grid.cell(CLIQUE_LEVEL)
    )
    with_hub = materialize(
        join_skewed(
            indexed_points,
            indexed_points.groupBy("cell").agg(F.min("node").alias("hub")),
            "cell",
        )
    )
    edges = [with_hub.selectExpr("node AS a", "hub AS b")]

    def resolve_dense_pairs(dense_pairs: DataFrame, _: DataFrame) -> DataFrame:
        hub_edges = dense_pairs.where("whole").select("a_hub", "b_hub").distinct()
        edges.append(hub_edges.toDF("a", "b"))
        return dense_pairs.join(hub_edges, hub_edges.columns, "left_anti")

    neighbor_pairs = grid.search(
        with_hub, CLIQUE_LEVEL, F.col("a_hub") < F.col("b_hub"), resolve_dense_pairs
    )
    edges.append(neighbor_pairs.selectExpr("p_hub AS a", "q_hub AS b").distinct())
    return union_all(edges).where(F.col("a") != F.col("b"))


def _filter_points_in_cells(
    cell_pairs: DataFrame, indexed_points: DataFrame
) -> DataFrame:
    cells = cell_pairs.selectExpr("explode(array(a_cell, b_cell)) AS cell").distinct()
    return join_skewed(indexed_points, cells, "cell", "left_semi")


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix all columns. Flat columns, unlike structs, keep a join's generated code small enough to run fast."""
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))


def _squared_length(offsets: dict[str, str]) -> str:
    return " + ".join(f"{offsets[axis]} * {offsets[axis]}" for axis in _SPATIAL_AXES)
