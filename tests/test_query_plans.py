"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from plumeline.cli import discover_queries
from plumeline.schemas import API_RESPONSES
from plumeline.sources.responses import api_weather
from plumeline.sources.tables import read_table

QUERIES = {
    **discover_queries(),
    "api_weather": lambda spark, data_dir: api_weather(
        read_table(spark, data_dir, API_RESPONSES)
    ),
}

# Fully lazy queries: the returned plan contains all of their work.
SINGLE_PLAN_QUERIES = [
    "api_field_profile",
    "api_request_outcomes",
    "api_weather",
    "aqi_weather_regression",
    "cities_without_share",
    "co2_calendar_trend",
    "interpolate_temperature_gaps",
    "late_arrival_profile",
    "late_data_restatements",
    "missing_station_days",
    "observed_date_spine",
    "reconcile_api_weather",
    "run_request_kpis",
    "run_station_date_grid",
    "weather_integrity_check",
    "worst_cities_per_day",
]


@pytest.fixture
def plan_of(spark, odd_dir, many_partitions, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast."""

    def explain(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cartesian_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("add_fahrenheit", 0),
        ("join_weather", 2),
        ("join_coverage", 2),
        ("late_data_restatements", 2),
        ("stuck_sensor_runs", 2),
        ("station_city_history", 2),
        ("co2_calendar_trend", 4),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan_of("join_weather"))
    assert shuffle_inputs and all("partial_min_by" in line for line in shuffle_inputs)


def test_daily_city_avg_prunes_unused_columns(plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("daily_city_avg", "formatted")
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        ["reading_id", "station_id", "date", "aqi", "co2_ppm"],
        ["weather_id", "station_id", "date", "city"],
    ]


def test_string_date_filter_is_pushed_down(plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of("filter_date_window", "formatted")
    ).group()
    assert (
        "GreaterThanOrEqual(date,2024-03-18), LessThan(date,2024-04-01)"
        in pushed_filters
    )


@pytest.mark.parametrize("name", ["api_field_profile", "api_weather"])
def test_response_bodies_are_parsed_in_single_plan_node(plan_of, name):
    plan_lines = plan_of(name, "formatted").splitlines()
    assert sum("regexp_replace" in line for line in plan_lines) == 1
    assert sum("from_json" in line and "_results" in line for line in plan_lines) == 1


@pytest.mark.parametrize("name", ["api_weather", "join_weather"])
def test_codegen_methods_stay_below_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000
