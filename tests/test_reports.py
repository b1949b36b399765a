"""Test report parameters and edge cases against hand-computed results."""

from datetime import date

from plumeline.analytics.cities import (
    find_pollution_episodes,
    rank_most_polluted_cities,
)
from plumeline.analytics.requests import compute_kpis_per_request
from plumeline.analytics.stations import interpolate_temperatures, find_stuck_periods
from plumeline.quality.coverage import build_backfill_windows
from plumeline.quality.profiles import find_cities_missing_share
from tests.support import day, make_df, collect_sorted


def test_request_kpis_handle_max_date_range_without_exploding_days(spark):
    schema = "run_id long, run_date date, start_date string, end_date string, station_list string"
    station_list = ",".join(f"S{number}" for number in range(1000))
    requests = make_df(
        spark, schema, [(1, day(1), "0001-01-01", "9999-12-31", station_list)]
    )
    readings = make_df(
        spark,
        "reading_id long, station_id string, date date, aqi double, co2_ppm double",
        [
            (1, "S7", day(1), 40.0, None),
            (2, "S7", day(1), 9.0, 9.0),
            (3, "S8", day(2), 60.0, None),
        ],
    )
    expected_days = 1000 * date.max.toordinal()
    assert collect_sorted(compute_kpis_per_request(requests, readings)) == [
        (1, expected_days, 2, 50.0, None)
    ]


def test_city_ranking_breaks_ties_by_code_point_and_excludes_unknown(spark):
    rows = [(city, day(1), 80.0) for city in ("😀", "ｚ", "a", "Z", "Unknown")]
    station_days = make_df(spark, "city string, date date, aqi double", rows)
    ranked = rank_most_polluted_cities(station_days, count=3)
    assert collect_sorted(ranked, "position", "city") == [(1, "Z"), (2, "a"), (3, "ｚ")]


def test_episode_ends_at_gap_and_reports_earliest_peak_date(spark):
    means = {1: 60.0, 2: 70.0, 3: 70.0, 5: 51.0, 6: None, 7: 50.0}
    rows = [("North", day(n), mean) for n, mean in means.items()]
    city_days = make_df(spark, "city string, date date, avg_aqi double", rows)
    assert collect_sorted(find_pollution_episodes(city_days, limit=50)) == [
        ("North", day(1), day(3), 3, 70.0, day(2)),
        ("North", day(5), day(5), 1, 51.0, day(5)),
    ]


def test_null_value_or_missing_day_ends_stuck_period(spark):
    values = {1: 400.0, 2: 400.0, 3: None, 4: 400.0, 6: 400.0, 7: 401.0}
    rows = [("A", day(n), value) for n, value in values.items()]
    readings = make_df(spark, "station_id string, date date, co2_ppm double", rows)
    assert collect_sorted(find_stuck_periods(readings, min_days=2)) == [
        ("A", day(1), day(2), 2, 400.0)
    ]


def test_interpolation_replaces_out_of_range_values_without_extrapolating(spark):
    rows = [
        ("A", day(n), value)
        for n, value in {1: None, 2: -2.0, 3: 999.0, 6: 2.0}.items()
    ]
    weather = make_df(spark, "station_id string, date date, temp_c double", rows)
    expected = [("A", day(n), n - 4.0, 2 < n < 6) for n in range(2, 7)]
    assert collect_sorted(interpolate_temperatures(weather)) == expected


def test_backfill_windows_cover_only_missing_days(spark):
    rows = [("A", day(n)) for n in (1, 2, 3, 4, 6)]
    windows = build_backfill_windows(
        make_df(spark, "station_id string, date date", rows), max_days=3
    )
    expected = [
        ("A", day(1), day(3), 3),
        ("A", day(4), day(4), 1),
        ("A", day(6), day(6), 1),
    ]
    assert collect_sorted(windows) == expected


def test_near_match_is_first_line_with_different_spelling(spark):
    weather = make_df(spark, "city string", [("Ærø",), ("Aero",), (None,)])
    lines = [(1, "Ærø", None), (2, "Ærø", 0.4), (3, " ÆRØ", 0.5), (4, "ærø", 0.6)]
    shares = make_df(spark, "line_no long, city string, renewable_share double", lines)
    assert collect_sorted(find_cities_missing_share(weather, shares)) == [
        ("Aero", "not_listed", 1, None),
        ("Unknown", "not_listed", 1, None),
        ("Ærø", "not_numeric", 1, 3),
    ]
