"""Exact nearest-neighbor search within a radius, avoiding all-pairs comparisons in dense areas.

The search uses branch and bound. Candidates are grouped into cells, and each target is first joined
to the summaries of nearby cells. A summary provides one representative candidate and a lower bound
for the rest, so the best match so far prunes most cells. Of the remaining cells, sparse ones are
searched exhaustively and dense ones are subdivided for the next iteration.

A match, or "offer", is a struct of distance and candidate id, so the minimum is the best match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.geo import (
    AXES,
    cell_aggregates,
    distance_m,
    min_box_distance_m,
)
from plumeline.operators.joins import Lookup, salted_join
from plumeline.operators.stacking import union_by_name
from plumeline.workspace import checkpoint, checkpoint_with_metric

MAX_CELL_MEMBERS = 64

_SPLITS_PER_AXIS = 4


def nearest_within(
    targets: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    max_distance_m: float,
    rounding: Callable[[Column], Column] = lambda distance: distance,
) -> DataFrame:
    """Find each target's nearest candidate within `max_distance_m` that shares its `group_keys`.

    Both inputs need the `group_keys` columns and `point`; candidates also need `candidate_id`.
    All target columns except `point` identify the target and are returned, followed by
    `nearest_id` and `distance_m`. Targets with no candidate in range are omitted.
    Distances are compared after `rounding`, which must preserve order and change no distance by
    more than 1 m. Ties go to the lowest id. Both inputs are read several times.
    """
    id_columns = [name for name in targets.columns if name != "point"]
    search = _NearestNeighborSearch(
        id_columns, list(group_keys), max_distance_m, rounding
    )
    matches = union_by_name(*search.offers(targets, candidates))
    best_matches = matches.groupBy(*id_columns).agg(F.min("best").alias("best"))
    nearest = best_matches.select(
        *id_columns, F.col("best.id").alias("nearest_id"), "best.distance_m"
    )
    return nearest.where(F.col("distance_m") <= max_distance_m)


@dataclass(frozen=True)
class _NearestNeighborSearch:
    """The steps of the branch-and-bound search.

    `active_candidates` holds the candidates still being searched, each with its `cell` and that
    cell's `parent`. Each row of `probes` pairs a target with a `parent` whose cells it must search,
    and carries the target's `best` match so far. A top-level cell is its own parent.
    """

    identity: list[str]
    group: list[str]
    max_distance_m: float
    rounding: Callable[[Column], Column]

    def offers(self, targets: DataFrame, candidates: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames of targets and matches whose union includes each target's best match."""
        can_improve = F.col("bound") < F.col("best")
        is_dense = F.col("members") > MAX_CELL_MEMBERS
        probes, active_candidates = self._top_cells(targets, candidates)
        while True:
            cells = self._summarise(active_candidates)
            target_cells, pending_count = checkpoint_with_metric(
                self._promising(probes, cells), F.count_if(can_improve & is_dense)
            )
            sparse_members, dense_members = self._split(
                active_candidates, cells.rows.where(is_dense)
            )
            yield target_cells.select(*self.identity, "best")
            yield self._ask_members(
                target_cells.where(can_improve & ~is_dense), sparse_members
            )
            if not pending_count:
                return
            next_probes = target_cells.where(can_improve & is_dense).withColumnRenamed(
                "cell", "parent"
            )
            probes = next_probes.drop("bound", "members")
            active_candidates = checkpoint(dense_members)

    def _top_cells(
        self, targets: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign top-level cubes twice as wide as the radius, so a target probes two per axis."""
        radius_m = self.max_distance_m + 1

        def grid_index(axis: str, offset: float = 0) -> Column:
            return F.floor((F.col(f"point.{axis}") + offset) / (2 * radius_m))

        for axis in AXES:
            indices_in_range = F.sequence(
                grid_index(axis, -radius_m), grid_index(axis, radius_m)
            )
            targets = targets.withColumn(f"_{axis}", F.explode(indices_in_range))
        probes = targets.select(
            *self.identity,
            F.col("point").alias("target"),
            F.xxhash64(*[f"_{axis}" for axis in AXES]).alias("parent"),
            F.lit(None).alias("best"),
        )
        cell_id = F.xxhash64(*map(grid_index, AXES))
        return probes, candidates.withColumns({"parent": cell_id, "cell": cell_id})

    def _summarise(self, active_candidates: DataFrame) -> Lookup:
        cells = active_candidates.groupBy(*self.group, "parent", "cell").agg(
            *cell_aggregates("candidate_id")
        )
        return Lookup(cells, [*self.group, "parent"])

    def _promising(self, probes: DataFrame, cells: Lookup) -> DataFrame:
        """Pair each target with the cells that contain its `best` match or could improve on it."""
        target = F.col("target")
        first_match = self._offer(distance_m(target, F.col("first_point")), "first_id")
        # A cell's first member has its lowest id, so this is a lower bound for every member.
        lower_bound = self._offer(
            min_box_distance_m(target, target, F.col("low"), F.col("high")), "first_id"
        )
        best_match = F.least(
            "best", F.min("offer").over(Window.partitionBy(*self.identity))
        )
        return (
            cells.attach(probes, spread_by=self.identity, how="inner")
            .withColumns({"offer": first_match, "bound": lower_bound})
            .where(F.col("bound.distance_m") <= self.max_distance_m)
            .withColumn("best", best_match)
            .where(F.col("bound") <= F.col("best"))
            .select(*self.identity, "target", "best", "bound", "cell", "members")
        )

    def _ask_members(self, target_cells: DataFrame, members: DataFrame) -> DataFrame:
        pairs = salted_join(
            target_cells, members, [*self.group, "cell"], self.identity, how="inner"
        )
        member_match = self._offer(
            distance_m(F.col("target"), F.col("point")), "candidate_id"
        )
        return pairs.select(*self.identity, member_match.alias("best"))

    def _split(
        self, active_candidates: DataFrame, dense_cells: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of sparse cells, and those of `dense_cells` reassigned to subcells."""
        bounding_boxes = Lookup(
            dense_cells.select(*self.group, "cell", "low", "high"),
            [*self.group, "cell"],
        )
        with_bounds = bounding_boxes.attach(
            active_candidates, spread_by=["candidate_id"]
        )
        point = F.col("point")
        low = F.col("low")
        high = F.col("high")
        fractions = [
            F.try_divide(point[axis] - low[axis], high[axis] - low[axis])
            for axis in AXES
        ]
        subcell_id = F.xxhash64(
            "cell", *[F.floor(fraction * _SPLITS_PER_AXIS) for fraction in fractions]
        )
        reassigned = with_bounds.where(low.isNotNull()).withColumns(
            {"parent": F.col("cell"), "cell": subcell_id}
        )
        columns = *self.group, "parent", "cell", "candidate_id", "point"
        return with_bounds.where(low.isNull()).select(*columns), reassigned.select(
            *columns
        )

    def _offer(self, distance: Column, id_column: str) -> Column:
        return F.struct(
            self.rounding(distance).alias("distance_m"), F.col(id_column).alias("id")
        )
