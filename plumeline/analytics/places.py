"""Spatial analytics: nearest-neighbour weather imputation and clustering of co-located stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    cell_aggregates,
    distance_m,
    min_box_distance_m,
    has_valid_coordinates,
    to_cartesian_point,
)
from plumeline.operators.components import connected_components
from plumeline.operators.joins import Lookup, salted_join
from plumeline.operators.nearest import nearest_within
from plumeline.operators.stacking import union_by_name
from plumeline.schemas import STATION_DAY
from plumeline.sources.cleaning import has_key
from plumeline.workspace import checkpoint, checkpoint_with_metric

MAX_NEIGHBOUR_DISTANCE_M = 10_000
SITE_LINK_DISTANCE_M = 50

# Grid cells are joined in blocks of this many per axis. A link spans at most two cells per axis.
_CELLS_PER_BLOCK = 8
_CELLS_PER_LINK = 2


def impute_nearest_temperatures(
    readings: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    max_distance_m: int = MAX_NEIGHBOUR_DISTANCE_M,
) -> DataFrame:
    """Impute the nearest same-day temperature for each station-day with a reading but no weather.

    Only registered stations with valid coordinates are considered. Distances are rounded to whole
    metres. If no donor is in range, `donor_id`, `distance_m` and `temp_c` are null.
    """
    combined = union_by_name(readings.select(*STATION_DAY), weather).where(has_key())
    station_days = combined.groupBy(*STATION_DAY).agg(
        (F.count("weather_id") == 0).alias("lacks_weather"),
        F.min_by("temp_c", "weather_id").alias("temp_c"),
    )
    geolocated = checkpoint(station_days.join(_station_points(stations), "station_id"))
    missing_weather = geolocated.where("lacks_weather").select(*STATION_DAY, "point")
    # Pack the temperature with the ID; joining it back later would be skewed by common donors.
    donor = F.struct("station_id", "temp_c").alias("candidate_id")
    donors = geolocated.where("temp_c IS NOT NULL").select(donor, "date", "point")
    nearest = nearest_within(
        missing_weather, donors, ["date"], max_distance_m, rounding=F.rint
    )
    return missing_weather.join(nearest, STATION_DAY, "left").select(
        *STATION_DAY,
        F.col("nearest_id.station_id").alias("donor_id"),
        F.col("distance_m").cast("int"),
        "nearest_id.temp_c",
    )


def cluster_stations_into_sites(
    stations: DataFrame, link_m: float = SITE_LINK_DISTANCE_M
) -> DataFrame:
    """Assign each station to a site by single-linkage clustering with maximum distance `link_m`.

    Space is divided into cubic grid cells small enough that all stations in a cell are linked.
    Connected components are therefore computed over cells, which keeps the node degree low
    regardless of station density. A station without valid coordinates forms its own site.
    """
    if link_m <= 0:
        raise ValueError(f"the link distance must be positive, not {link_m}")
    diagonal = 2 * EARTH_RADIUS_M * math.sin(link_m / (2 * EARTH_RADIUS_M))
    cell_size = 0.999 * diagonal / math.sqrt(3)
    cell = F.struct(
        *[F.floor(F.col(f"point.{axis}") / cell_size).alias(axis) for axis in AXES]
    )
    points = checkpoint(_station_points(stations).withColumn("node", cell))
    cells = checkpoint(points.groupBy("node").agg(*cell_aggregates("station_id")))

    components = connected_components(_find_linked_cells(cells, points, link_m))
    labelled = checkpoint(
        cells.join(components, "node", "left").select(
            "node", "first_id", "members", F.coalesce("component", "node").alias("site")
        )
    )
    site_totals = labelled.groupBy("site").agg(
        F.min("first_id").alias("site_id"), F.sum("members").alias("site_size")
    )
    cell_sites = Lookup(site_totals, ["site"]).attach(labelled, spread_by=["node"])
    cell_sites = cell_sites.select("node", "site_id", "site_size")
    clustered = Lookup(cell_sites, ["node"]).attach(points, spread_by=["station_id"])
    singletons = stations.where(
        ~F.coalesce(has_valid_coordinates(), F.lit(False))
    ).select(
        "station_id", F.col("station_id").alias("site_id"), F.lit(1).alias("site_size")
    )
    return union_by_name(clustered.select(*singletons.columns), singletons)


def _station_points(stations: DataFrame) -> DataFrame:
    return stations.where(has_valid_coordinates()).select(
        "station_id", to_cartesian_point().alias("point")
    )


def _find_linked_cells(cells: DataFrame, points: DataFrame, link_m: float) -> DataFrame:
    """Find the cell pairs `a`, `b` linked by two stations within `link_m` of each other.

    Comparing the first station of each cell resolves most pairs. The rest fall back to a
    nearest-neighbour search from each station in one cell to the stations in the other.
    """
    is_resolved = F.col("settled")
    pairs, unresolved_count = checkpoint_with_metric(
        _find_candidate_cell_pairs(cells, link_m), F.count_if(~is_resolved)
    )
    links = pairs.where(is_resolved).select("a", "b")
    if not unresolved_count:
        return links
    unresolved_pairs = pairs.where(~is_resolved).select("a", "b")
    query_points = points.withColumnRenamed("node", "a")
    targets = salted_join(
        query_points, unresolved_pairs, ["a"], spread_by=["station_id"], how="inner"
    )
    candidates = points.withColumnsRenamed({"node": "b", "station_id": "candidate_id"})
    matches = nearest_within(checkpoint(targets), candidates, ["b"], link_m)
    return union_by_name(links, matches.select("a", "b").distinct())


def _find_candidate_cell_pairs(cells: DataFrame, link_m: float) -> DataFrame:
    """Find the unique cell pairs whose station bounding boxes are within `link_m` of each other."""
    left, right = cells, cells
    for axis in AXES:
        index = F.col(f"node.{axis}")
        offsets = (-_CELLS_PER_LINK, 0, _CELLS_PER_LINK)
        min_block, block, max_block = [
            F.floor((index + offset) / _CELLS_PER_BLOCK) for offset in offsets
        ]
        left = left.withColumn(axis, F.explode(F.sequence(min_block, max_block)))
        right = right.withColumn(axis, block)
    a, b = F.col("a"), F.col("b")
    cell_struct = F.struct(*cells.columns)
    return (
        left.select(*AXES, cell_struct.alias("a"))
        .join(right.select(*AXES, cell_struct.alias("b")), list(AXES))
        .where(
            (a.node < b.node)
            & (min_box_distance_m(a.low, a.high, b.low, b.high) <= link_m)
        )
        .select(
            a.node.alias("a"),
            b.node.alias("b"),
            (distance_m(a.first_point, b.first_point) <= link_m).alias("settled"),
        )
    )
