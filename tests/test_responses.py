"""Test weather API response parsing. All bodies, including malformed ones, are synthetic."""

import json

from plumeline import DateWindow
from plumeline.quality.service import field_profile, request_outcomes
from plumeline.sources.responses import api_weather, ingest_responses
from plumeline.workspace import Workspace
from tests.support import day, make_df, collect_sorted

RESPONSES_SCHEMA = "response_id long, request_id long, attempt int, date_from date, status int, body string"


def responses(spark, *bodies: str | None, status: int | None = 200):
    return make_df(
        spark,
        RESPONSES_SCHEMA,
        [(n, n, 1, day(1), status, b) for n, b in enumerate(bodies)],
    )


def test_parses_object_and_array_payloads_leaving_missing_measures_null(spark, events):
    full_record = {
        "location": "A",
        "city": "North",
        "coordinates": {"latitude": 0.0, "longitude": -91.5},
        "date": {"utc": "2025-03-02T23:30:00Z"},
        "temperature": 0,
        "humidity": 55,
        "precipitation": 1.2,
    }
    sparse_record = {
        "location": "",
        "station_id": "B",
        "place": "South",
        "date": "2025-03-05",
    }
    bodies = [
        {"results": [full_record]},
        [sparse_record, 7, {}],
        {"results": []},
        {"results": 3},
        [1],
    ]
    responses_df = responses(spark, *map(json.dumps, bodies), "not json")
    ingested = ingest_responses(responses_df.union(responses_df), Workspace(spark))

    assert collect_sorted(ingested.weather) == [
        (0, 1, "A", day(2), "North", 0.0, -91.5, 0.0, 55.0, 1.2),
        (1, 1, "B", day(1), "South", None, None, None, None, None),
        (1, 3, None, day(1), "Unknown", None, None, None, None, None),
    ]
    failures = [
        (2, "empty"),
        (3, "unexpected_shape"),
        (4, "no_objects"),
        (5, "not_json"),
    ]
    assert collect_sorted(ingested.unusable) == failures
    assert events("responses_ingested")[0]["records"] == 3
    assert events("responses_without_records")[0]["not_json"] == 1


def test_ignores_records_from_error_responses(spark):
    assert api_weather(responses(spark, '[{"location": "A"}]', status=502)).isEmpty()


def test_duplicate_key_uses_last_value(spark):
    body = '[{"location": "A", "humidity": 1, "location": "B", "temperature": 1e999}]'
    weather = api_weather(responses(spark, body))
    assert collect_sorted(weather, "station_id", "humidity", "temp_c") == [
        ("B", 1.0, None)
    ]


def test_duplicate_nested_field_uses_last_value_regardless_of_type(spark):
    nested = '"date": {"utc": "2025-03-09"}'
    weather = api_weather(
        responses(spark, f'[{{{nested}, "date": "x"}}, {{"date": 1, {nested}}}]')
    )
    assert collect_sorted(weather, "position", "date") == [(1, day(1)), (2, day(9))]


def test_stages_only_selected_records(spark, events):
    records = [{"date": {"utc": str(day(number))}} for number in range(1, 11)]
    workspace = Workspace(spark)
    window = DateWindow(day(4), day(5))
    ingest_responses(
        responses(spark, json.dumps(records)), workspace, select=window.select
    )
    assert collect_sorted(spark.read.parquet(f"{workspace.path}/*"), "date") == [
        (day(4),),
        (day(5),),
    ]
    assert events("responses_ingested")[0]["records"] == 10


def test_duplicate_key_is_profiled_once_using_last_type(spark):
    responses_df = responses(
        spark, '[{"a": 1, "a": "1", "_b": null}, {"a": "x", "_b": 1e999}]'
    )
    profile = field_profile(responses_df.withColumnRenamed("date_from", "fetched_at"))
    expected = [("_b", "null", 1), ("_b", "number", 1), ("a", "string", 2)]
    assert collect_sorted(profile, "field", "json_type", "records") == expected


def test_json_strings_are_preserved_without_type_coercion(spark):
    ids = ["7", "true", "_x", '{"a": 1}', 'quote" and slash\\', "Ærø 😀"]
    records = [
        {"location": value, "humidity": "_5"} for value in [*ids, 7, True, {"a": 1}]
    ]
    weather = api_weather(
        responses(spark, json.dumps([*records, json.dumps(records[0])]))
    )
    expected = [
        (n, value, None) for n, value in enumerate([*ids, None, None, None], start=1)
    ]
    assert collect_sorted(weather, "position", "station_id", "humidity") == expected


def test_malformed_field_rejects_entire_body(spark):
    assert api_weather(
        responses(spark, '[{"location": "A", "place": "\\uffa", "x": 1}]')
    ).isEmpty()


def test_record_limit_is_optional_and_counts_elements_of_any_type(
    spark, tmp_path, events
):
    responses_df = responses(
        spark, json.dumps([None] * 4998 + [{}] * 3), json.dumps([0] * 5000)
    )
    assert collect_sorted(api_weather(responses_df), "position") == [
        (4999,),
        (5000,),
        (5001,),
    ]
    assert ingest_responses(responses_df, Workspace(spark)).weather.count() == 3
    assert not events("records_over_limit")

    limited = ingest_responses(responses_df, Workspace(spark), max_records=5000)
    assert collect_sorted(limited.set_overflow_aside(str(tmp_path)), "position") == [
        (4999,),
        (5000,),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path)), "response_id", "position"
    ) == [(0, 5001)]
    assert [event["records"] for event in events("records_over_limit")] == [1]
    outcomes = collect_sorted(request_outcomes(responses_df), "outcome", "elements")
    assert outcomes == [("ok", 5000), ("over_cap", 5001)]


def test_body_must_be_exactly_one_json_value(spark):
    with_trailing_data = "[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]"
    invalid_bodies = (
        *with_trailing_data,
        None,
        "",
        "[[{}]",
        "[{},]",
        "[NaN]",
        "{'a': 1}",
    )
    outcomes = request_outcomes(responses(spark, *invalid_bodies, " \n[{}]\n "))
    assert collect_sorted(outcomes, "outcome") == [("not_json",)] * len(
        invalid_bodies
    ) + [("ok",)]
