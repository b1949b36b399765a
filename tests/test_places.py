"""Test nearest-station search and site clustering against brute force on dense and edge-case data."""

import math
import random
from itertools import combinations

import pytest

from plumeline.analytics.places import (
    impute_nearest_temperatures,
    cluster_stations_into_sites,
)
from plumeline.operators import nearest
from tests.support import assert_same_rows, reference_components, day, make_df

STATIONS_SCHEMA = "station_id string, lat double, lon double"


def haversine_m(point: tuple[float, float], other: tuple[float, float]) -> float:
    lat, lon, other_lat, other_lon = map(math.radians, (*point, *other))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


def random_points(
    rng: random.Random, lat: float, lon: float, degrees: float, count: int
) -> list:
    return [
        (
            lat - rng.uniform(0, degrees),
            (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def named(rng: random.Random, points: list) -> dict[str, tuple[float, float]]:
    return {
        f"S{n}": point for n, point in zip(rng.sample(range(9999), len(points)), points)
    }


@pytest.mark.parametrize("cell_size", [4, nearest.MAX_CELL_MEMBERS])
def test_imputes_from_nearest_station_and_breaks_ties_by_id(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(nearest, "MAX_CELL_MEMBERS", cell_size)
    rng = random.Random(5)
    sparse_points = random_points(rng, 10, 180, 0.5, 150)
    dense_points = random_points(rng, 9.9, 180, 0.0001, 200)
    polar_points = [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(30)]
    coords = named(
        rng,
        sparse_points
        + dense_points
        + polar_points
        + [(9.95, 180.0)] * 150
        + [(-40.0, 0.0)],
    )
    expected_days = [(station, day(n)) for station in coords for n in (1, 2)]
    reported = {
        key: rng.choice([None, *range(9)])
        for key in expected_days
        if rng.random() < 0.7
    }

    expected = []
    for station, date in set(expected_days) - set(reported):
        candidates = [
            (round(haversine_m(coords[station], coords[donor])), donor, float(temp_c))
            for (donor, donor_date), temp_c in reported.items()
            if donor_date == date and temp_c is not None
        ]
        distance_m, donor, temp_c = min(
            (c for c in candidates if c[0] <= 10_000), default=[None] * 3
        )
        expected.append((station, date, donor, distance_m, temp_c))

    weather = [(n, *key, temp_c) for n, (key, temp_c) in enumerate(reported.items())]
    imputed = impute_nearest_temperatures(
        make_df(spark, "station_id string, date date", expected_days),
        make_df(
            spark,
            "weather_id long, station_id string, date date, temp_c double",
            weather,
        ),
        make_df(
            spark,
            STATIONS_SCHEMA,
            [(station, *point) for station, point in coords.items()],
        ),
    )
    assert_same_rows(imputed.collect(), expected)


def test_sites_are_connected_components_of_nearby_stations(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_CELL_MEMBERS", 4)
    rng = random.Random(6)
    clusters = [
        random_points(rng, *centre, 0.0001, 12)
        for centre in random_points(rng, 0, 180, 0.004, 40)
    ]
    chain = [(50 + 0.0004 * step, 7.0) for step in range(40)]
    coords = named(rng, sum(clusters, []) + chain + [(90.0, 10.0), (90.0, -170.0)] * 20)
    edges = [
        pair
        for pair in combinations(coords, 2)
        if haversine_m(*map(coords.get, pair)) <= 50
    ]
    coords |= {
        "nowhere": (None, None),
        "off": (999.0, 999.0),
        "off too": (999.0, 999.0),
    }

    expected = [
        (s, site[0], len(site))
        for site in reference_components(coords, edges)
        for s in site
    ]
    stations = make_df(
        spark, STATIONS_SCHEMA, [(station, *point) for station, point in coords.items()]
    )
    assert_same_rows(cluster_stations_into_sites(stations).collect(), expected)


def test_link_distance_must_be_positive(spark):
    with pytest.raises(ValueError, match="must be positive"):
        cluster_stations_into_sites(make_df(spark, STATIONS_SCHEMA, []), link_m=0)
