"""Unit tests for column expressions."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumeline.functions import dates, geo, parsing, ratings, units
from tests.support import day, make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, data_type: str, values) -> dict:
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return dict(
            zip(values, [row[0] for row in df.select(column_fn(df.value)).collect()])
        )

    return apply


def test_parse_number_accepts_only_finite_decimals(evaluate):
    expected = {" 12 ": 12.0, "1e3": 1000.0, "+.5": 0.5, "-7.": -7.0, "1.5E-1": 0.15}
    invalid_values = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1,200",
        "12d",
        "7f",
        "1e999",
        "1\n",
        "0x1p3",
        "1 2",
        "٣",
    ]
    expected |= dict.fromkeys(invalid_values)
    assert evaluate(parsing.parse_number, "string", expected) == expected


def test_non_finite_doubles_become_null(evaluate):
    expected = {1.5: 1.5, 1e308: 1e308} | dict.fromkeys(
        [None, math.nan, math.inf, -math.inf]
    )
    assert evaluate(parsing.finite, "double", expected) == expected


def test_parse_day_ignores_timezone_offset(evaluate):
    timestamps = [
        "2025-01-01",
        "2025-01-01T23:30:00-06:00",
        "2025-01-01T00:15:00+09:00",
    ]
    assert set(evaluate(parsing.parse_day, "string", timestamps).values()) == {
        date(2025, 1, 1)
    }


def test_parse_day_returns_null_for_partial_or_invalid_dates(evaluate):
    invalid_values = [
        None,
        "",
        "n/a",
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        " 2025-01-01",
    ]
    assert evaluate(parsing.parse_day, "string", invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_parse_exact_date_rejects_trailing_characters(evaluate):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 ": None,
        "2024-02-29T00:00": None,
    }
    assert evaluate(parsing.parse_exact_date, "string", expected) == expected


def test_split_names_trims_whitespace_and_keeps_duplicates(evaluate):
    expected = {
        " A, ,B,A,": ["A", "B", "A"],
        "\ta b\n,\xa0c\u3000": ["a b", "c"],
        None: [],
    }
    assert evaluate(parsing.split_names, "string", expected) == expected


def test_fahrenheit_matches_python_for_every_hundredth_of_a_degree(evaluate):
    expected = {c / 100: round(c / 100 * 9 / 5 + 32, 1) for c in range(-9000, 6001)}
    assert (expected[-40], expected[0.25], expected[1.75]) == (-40.0, 32.5, 35.1)
    assert evaluate(units.to_fahrenheit, "double", expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False)
        | st.integers(-(10**17), 10**17).map(lambda n: n / 20),
        min_size=100,
    )
)
def test_rounding_matches_python_for_any_double(evaluate, numbers):
    assert evaluate(units.round_to_tenth, "double", numbers) == {
        n: round(n, 1) for n in numbers
    }


def test_aqi_upper_bounds_are_inclusive_and_null_maps_to_worst_category(evaluate):
    expected = {
        -1.0: "Good",
        50.0: "Good",
        50.1: "Moderate",
        100.0: "Moderate",
        150.0: "Unhealthy for SG",
        150.1: "Unhealthy+",
        None: "Unhealthy+",
    }
    assert evaluate(ratings.aqi_bucket, "double", expected) == expected


def test_aqi_bucket_supports_custom_null_label(evaluate):
    expected = {None: "No data", 200.0: "Unhealthy+"}
    assert (
        evaluate(lambda aqi: ratings.aqi_bucket(aqi, "No data"), "double", expected)
        == expected
    )


def test_share_band_lower_bounds_are_inclusive(evaluate):
    expected = {
        0.0: "low",
        0.25: "medium",
        0.5: "high",
        0.75: "very_high",
        1.0: "very_high",
    }
    expected |= dict.fromkeys([None, -0.1, 1.1], "unknown")
    assert evaluate(ratings.share_band, "double", expected) == expected


def test_alignment_requires_high_share_and_low_aqi(spark):
    cases = [(0.5, 100.0), (0.49, 10.0), (0.9, 100.5), (None, 10.0), (0.9, None)]
    df = make_df(spark, "share double, aqi double", cases)
    results = df.select(ratings.classify_alignment(df.share, df.aqi)).collect()
    assert [row[0] for row in results] == ["Aligned"] + ["Needs Improvement"] * 4


def test_reversed_date_range_has_no_days(evaluate):
    start_date = dates.date_literal(day(2))
    end_dates = [day(3), day(2), day(-5), None]
    days = evaluate(
        lambda end_date: dates.calendar_days(start_date, end_date), "date", end_dates
    )
    counts = evaluate(
        lambda end_date: dates.day_count(start_date, end_date), "date", end_dates
    )
    assert list(days.values()) == [[day(2), day(3)], [day(2)], None, None]
    assert list(counts.values()) == [2, 1, 0, None]


@pytest.mark.parametrize("days", [[], [None], [day(1)], [day(1), None]])
def test_is_date_in_never_returns_null(spark, days):
    df = make_df(spark, "date date", [(day(1),), (day(2),), (None,)])
    for row in df.withColumn("listed", dates.is_date_in(days)).collect():
        assert row.listed is (row.date in days)


def test_distance_wraps_across_antimeridian(spark):
    locations_df = make_df(
        spark, "lat double, lon double", [(0.0, 179.5), (0.0, -179.5)]
    )
    endpoints_df = locations_df.agg(
        F.collect_list(geo.to_cartesian_point()).alias("ends")
    )
    metres = endpoints_df.select(
        geo.distance_m(endpoints_df.ends[0], endpoints_df.ends[1])
    ).first()[0]
    assert metres == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)


def test_parses_date_with_first_valid_format(evaluate):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd"]
    expected = {
        "03/01/2025T23:30:00-06:00": day(1),
        "13/03/2025": day(13),
        "20250302": day(2),
    }
    expected |= dict.fromkeys(
        [None, "", "3/1/2025", "02/30/2025", "2025-03-01", " 03/01/2025"]
    )
    parsed = evaluate(
        lambda text: parsing.parse_day_with_formats(text, formats), "string", expected
    )
    assert parsed == expected
    with pytest.raises(ValueError, match="MM/dd/yy"):
        parsing.parse_day_with_formats(F.lit(""), ["MM/dd/yy"])
