"""Query tests on a small station network, with expected results computed by hand, not by SQL."""

import math
from datetime import date, datetime, time

import pytest

from plumeline.cli import discover_queries
from plumeline.schemas import (
    AIR_QUALITY,
    AIR_QUALITY_UPDATES,
    RENEWABLE_SHARES,
    RUN_REQUESTS,
    STATIONS,
)
from tests.support import day, collect_sorted, write_tables


def arrival_time(day_number: int) -> datetime:
    return datetime.combine(day(day_number), time(23, 59))


WEATHER_COLUMNS = [
    "weather_id",
    "station_id",
    "date",
    "city",
    "temp_c",
    "temp_f",
    "loaded_at",
]
WEATHER = [
    (1, "A", day(0), "North", 0.25, 32.5, arrival_time(0)),
    (2, "A", day(0), "South", 99.0, None, arrival_time(1)),
    (3, "A", day(1), "North", math.nan, 50.0, arrival_time(3)),
    (4, "A", day(3), "North", 1.75, 35.2, arrival_time(3)),
    (5, "B", day(0), None, 10.0, 50.0, arrival_time(0)),
    (6, "b", day(0), "East", 70.0, 158.0, arrival_time(0)),
    (7, "b", day(1), "east", None, None, arrival_time(1)),
    (8, "b", day(3), "East", 70.0, 158.0, arrival_time(3)),
    (9, None, None, "North", None, math.inf, arrival_time(3)),
]

READING_COLUMNS = [*AIR_QUALITY.schema.names[:5], "loaded_at"]
READINGS = [
    (1, "A", "2025-02-28", "40", "400", arrival_time(9)),
    (2, "A", "2025-02-28", "90", "490", arrival_time(1)),
    (3, "A", "2025-03-01T23:30:00-06:00", "100", "n/a", arrival_time(2)),
    (4, "A", "2025-03-03", "160", "430", arrival_time(3)),
    (5, None, "2025-03-03", "10", "410", arrival_time(3)),
    (6, "A", "2025-02-30", "500", "500", arrival_time(3)),
]

UPDATES = [
    (1, "A", "2025-02-28", "1", "1"),
    (2, "A", "2025-02-28", "4e1", "400"),
    (3, "A", "2025-03-01", "100", "420"),
    (4, "A", "2025-03-03", "161", ""),
    (5, "B", "2025-03-03", "7", "7"),
    (6, None, "2025-03-03", "7", "7"),
]

SHARES = [
    (1, "North", "0.5"),
    (2, "North", " 5e-1 "),
    (3, "North", "47"),
    (4, "north", "47%"),
    (5, "north", None),
    (6, " ", "-0.1"),
    (7, None, "1"),
    (8, None, "0"),
]

REQUESTS = [
    (1, date(2024, 3, 5), None, None),
    (2, date(2024, 3, 5), "junk", ""),
    (3, date(2024, 3, 5), "2024-02-28", "2024-03-01"),
    (4, date(2024, 3, 5), "2024-03-02", "2024-03-01"),
    (5, date(2024, 3, 5), "2024-03-01 ", "2024-03-02"),
]

EXPECTED = {
    "weather_integrity_check": [(3, 3, day(0), day(3), 4)],
    "missing_station_days": [
        ("A", day(2)),
        ("B", day(1)),
        ("B", day(2)),
        ("B", day(3)),
    ],
    "fill_grid_gaps": [
        ("A", day(0), "North", 0.25, None, None, False),
        ("A", day(1), "North", 1.75, None, None, False),
        ("A", day(2), "Harbour", 1.75, None, None, True),
        ("A", day(3), "North", 1.75, None, None, False),
        ("B", day(0), "Unknown", 10.0, None, None, False),
        *[("B", day(n), "Unknown", 1.75, None, None, True) for n in (1, 2, 3)],
    ],
    "check_temp_consistency": [
        (2, 99.0, None, 210.2, "missing_f"),
        (3, None, 50.0, None, "missing_c"),
        (4, 1.75, 35.2, 35.1, "mismatch"),
    ],
    "validate_renewable_shares": [
        (1, "North", 0.5, []),
        (2, "North", 0.5, ["repeated"]),
        (3, "North", 47.0, ["range", "repeated", "conflict"]),
        (4, "north", None, ["no_share"]),
        (5, "north", None, ["no_share", "repeated"]),
        (6, " ", -0.1, ["no_city", "range"]),
        (7, None, 1.0, ["no_city"]),
        (8, None, 0.0, ["no_city"]),
    ],
    "resolve_run_windows": [
        (1, "default", "2024-02-21", "2024-03-05", 14),
        (2, "default", "2024-02-21", "2024-03-05", 14),
        (3, "given", "2024-02-28", "2024-03-01", 3),
        (4, "given", "2024-03-02", "2024-03-01", 0),
        (5, "invalid", None, None, None),
    ],
    "alignment_changes": [("North", day(3), day(1), "Needs Improvement", 160.0, 2)],
    "monthly_city_rollup": [
        ("all", None, None, 4, 1, 77.5, 160.0, 1240 / 3),
        ("city", "North", None, 3, 1, 100.0, 160.0, 415.0),
        ("city", "Unknown", None, 1, 0, 10.0, 10.0, 410.0),
        ("city_month", "North", "2025-02", 1, 1, 40.0, 40.0, 400.0),
        ("city_month", "North", "2025-03", 2, 1, 130.0, 160.0, 430.0),
        ("city_month", "Unknown", "2025-03", 1, 0, 10.0, 10.0, 410.0),
        ("month", None, "2025-02", 1, 1, 40.0, 40.0, 400.0),
        ("month", None, "2025-03", 3, 1, 90.0, 160.0, 420.0),
    ],
    "station_city_history": [
        ("A", day(0), None, "North", 3),
        ("b", day(0), day(0), "East", 1),
        ("b", day(1), day(2), "east", 1),
        ("b", day(3), None, "East", 1),
    ],
    "correction_effects": [
        ("A", day(0), 2, 40.0, 400.0, 1, 40.0, 400.0, "repeats"),
        ("A", day(1), 3, 100.0, 420.0, 3, 100.0, None, "changes"),
        ("A", day(3), 4, 161.0, None, 4, 160.0, 430.0, "erases"),
        ("B", day(3), 5, 7.0, 7.0, None, None, None, "adds"),
    ],
    "late_data_restatements": [
        ("North", day(0), 1, 1, 90.0, 490.0, 40.0, 400.0),
        ("North", day(1), 1, 0, None, None, 100.0, None),
        ("Unknown", day(1), 0, 1, 100.0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    def to_records(columns: list[str], rows: list[tuple]) -> list[dict]:
        return [dict(zip(columns, row)) for row in rows]

    return write_tables(
        tmp_path_factory.mktemp("network"),
        weather=to_records(WEATHER_COLUMNS, WEATHER),
        air_quality=to_records(READING_COLUMNS, READINGS),
        air_quality_updates=to_records(AIR_QUALITY_UPDATES.schema.names, UPDATES),
        renewable_shares=to_records(RENEWABLE_SHARES.schema.names, SHARES),
        run_requests=to_records(RUN_REQUESTS.schema.names, REQUESTS),
        stations=to_records(STATIONS.schema.names, [("A", "Depot", "Harbour"), ("B",)]),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, network, name):
    assert collect_sorted(discover_queries()[name](spark, network)) == EXPECTED[name]
