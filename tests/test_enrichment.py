"""Tests for enrichment and KPIs, using datasets small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from plumeline import Kpis, clean, enrich
from plumeline.jobs.metrics import compute_stage_counts
from plumeline.plans.enrichment import with_fahrenheit
from plumeline.schemas import SchemaError
from plumeline.workspace import Workspace
from tests.support import day, make_df, collect_sorted

READINGS_SCHEMA = (
    "reading_id long, station_id string, date date, aqi string, co2_ppm string"
)
WEATHER_SCHEMA = (
    "weather_id long, station_id string, date date, city string, temp_c double"
)
SHARES_SCHEMA = "line_no long, city string, renewable_share double"


@pytest.fixture(scope="module")
def dirty(spark):
    """Build inputs with duplicate keys, nulls and unmatched rows in both readings and weather."""
    readings = [
        (1, "A", day(1), "50", "400"),
        (2, "A", day(1), "999", "999"),
        (3, "B", day(1), "41", "410"),
        (4, "A", day(2), "n/a", None),
        (5, "C", day(2), "100", "420"),
        (6, "D", day(2), "150", "430"),
        (7, "A", day(20), "100.5", "415"),
    ]
    weather = [
        (1, "A", day(1), "North", 10.0),
        (2, "A", day(1), "North", 12.0),
        (3, "B", day(1), "North", None),
        (4, "A", day(2), "North", 20.0),
        (5, "D", day(2), "South", 30.0),
        (6, "A", day(20), "North", 25.0),
        (7, "Z", day(1), "South", 99.0),
    ]
    shares = make_df(spark, SHARES_SCHEMA, [(1, "North", 0.5), (2, "South", 0.2)])
    return (
        clean(make_df(spark, READINGS_SCHEMA, readings)),
        make_df(spark, WEATHER_SCHEMA, weather),
        shares,
    )


@pytest.fixture(scope="module")
def enriched(dirty):
    return enrich(*dirty)


@pytest.fixture(scope="module")
def reports(enriched):
    return {name: report.collect() for name, report in Kpis(enriched).reports().items()}


def test_medians_use_all_joined_rows_before_deduplication(enriched):
    # Deduplicating first would impute 22.5 degrees; the median of the shares table alone is 0.35.
    assert collect_sorted(enriched) == [
        (1, "A", day(1), 50.0, 400.0, "North", 10.0, 50.0, 0.5),
        (3, "B", day(1), 41.0, 410.0, "North", 12.0, 53.6, 0.5),
        (4, "A", day(2), None, None, "North", 20.0, 68.0, 0.5),
        (5, "C", day(2), 100.0, 420.0, "Unknown", 12.0, 53.6, 0.5),
        (6, "D", day(2), 150.0, 430.0, "South", 30.0, 86.0, 0.2),
        (7, "A", day(20), 100.5, 415.0, "North", 25.0, 77.0, 0.5),
    ]


def test_tables_without_row_ids_use_input_order(dirty, enriched):
    inputs_without_ids = [
        df.drop("reading_id", "weather_id", "line_no") for df in dirty
    ]
    assert collect_sorted(
        enrich(*inputs_without_ids).drop("reading_id")
    ) == collect_sorted(enriched.drop("reading_id"))


def test_trend_uses_row_based_window_across_date_gaps(reports):
    assert reports["daily_city"] == [
        ("North", day(1), 45.5, 405.0, 405.0, 0.0),
        ("North", day(2), None, None, 405.0, 0.0),
        ("North", day(20), 100.5, 415.0, 410.0, 5.0),
        ("South", day(2), 150.0, 430.0, 430.0, 0.0),
        ("Unknown", day(2), 100.0, 420.0, 420.0, 0.0),
    ]


def test_categories_count_station_days(reports):
    assert reports["aqi_categories"] == [
        ("North", "Good", 2),
        ("North", "Unhealthy for SG", 1),
        ("North", "Unhealthy+", 1),
        ("South", "Unhealthy for SG", 1),
        ("Unknown", "Moderate", 1),
    ]


def test_alignment_uses_latest_date_per_city(reports):
    assert reports["alignment"] == [
        ("South", 150.0, 0.2, "Needs Improvement"),
        ("Unknown", 100.0, 0.5, "Aligned"),
        ("North", 100.5, 0.5, "Needs Improvement"),
    ]


def test_moving_average_window_expands_to_seven_rows_then_slides(spark):
    readings = [
        (n, "S", day(1 + n), str(50 + 10 * n), str(400 + 2 * n)) for n in range(8)
    ]
    weather = [(n, "S", day(1 + n), "Town", 10.0) for n in range(8)]
    enriched_df = enrich(
        clean(make_df(spark, READINGS_SCHEMA, readings)),
        make_df(spark, WEATHER_SCHEMA, weather),
        make_df(spark, SHARES_SCHEMA, [(1, "Town", 0.6)]),
    )
    averages = [*range(400, 407), 408]
    deltas = [0, 1, 1, 1, 1, 1, 1, 2]
    trend = collect_sorted(
        Kpis(enriched_df).station_days(), "temp_f", "co2_7d_ma", "co2_7d_delta"
    )
    assert trend == [(50.0, average, delta) for average, delta in zip(averages, deltas)]


def test_extra_columns_pass_through_and_all_null_measure_stays_null(dirty):
    readings, weather, shares = dirty
    enriched_df = enrich(
        readings.withColumn("pm2.5", F.lit(7.0)),
        weather.withColumns(
            {"wind": F.lit("NW"), "humidity": F.lit(None).cast("double")}
        ),
        shares,
        include_fahrenheit=False,
    )
    row = Kpis(enriched_df).station_days().where("reading_id = 1").first()
    assert (row["pm2.5"], row.wind, row.humidity) == (7.0, "NW", None)
    assert "temp_f" not in enriched_df.columns


def test_rejects_conflicting_column_names_in_join(dirty):
    readings, weather, shares = dirty
    with pytest.raises(SchemaError, match=r"\['city'\]"):
        enrich(readings.withColumn("city", F.lit("Elsewhere")), weather, shares)


def test_fahrenheit_requires_celsius_and_preserves_existing_values(spark):
    input_df = make_df(
        spark, "temp_c double, temp_f double", [(10.0, None), (20.0, 1.0)]
    )
    assert collect_sorted(with_fahrenheit(input_df)) == collect_sorted(input_df)
    with pytest.raises(SchemaError, match="temp_c"):
        with_fahrenheit(input_df.drop("temp_c"))


def test_counts_ten_trillion_joined_rows_without_materializing_them(spark):
    key_exprs = "'A' AS station_id", "DATE '2025-03-01' AS date"
    ids_df = spark.range(100_000)
    readings = ids_df.selectExpr("id AS reading_id", *key_exprs, "1d AS aqi")
    celsius_expr = "double(nullif(id, 0)) AS temp_c"
    weather = ids_df.selectExpr(
        "id AS weather_id", *key_exprs, "'North' AS city", celsius_expr
    )
    shares = make_df(
        spark, SHARES_SCHEMA, [(line_no, "North", 0.5) for line_no in range(1000)]
    )

    assert collect_sorted(enrich(readings, weather, shares), "temp_c") == [(50_000.0,)]
    counts = dict(
        collect_sorted(
            compute_stage_counts(readings, weather, shares, Workspace(spark))
        )
    )
    assert (counts["joined"], counts["final_enriched"]) == (10**13, 1)
