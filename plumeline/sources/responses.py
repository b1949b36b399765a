"""Parsing of archived JSON responses from the weather API into weather rows.

A response body is either an array of records or an object with that array under `results`.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.functions.json_values import (
    as_object,
    as_text,
    is_json,
    parse_object_list,
    tag_strings,
    unquoted,
)
from plumeline.functions.parsing import (
    city_or_unknown,
    first_non_empty,
    parse_day,
    parse_number,
)
from plumeline.operators.dedup import drop_copies
from plumeline.operators.partitioning import ensure_min_parallelism
from plumeline.sinks.files import write_parquet
from plumeline.workspace import Workspace

# Expected maximum number of records per response. Readers return all records by default; a job
# can pass this as `max_records` to quarantine the excess.
EXPECTED_MAX_RECORDS = 5000

HTTP_OK = 200

# Reasons a response may yield no records.
FAILURES = (
    "no_answer",
    "http_error",
    "not_json",
    "unexpected_shape",
    "empty",
    "no_objects",
)

# The provider's field names as tagged keys. Values are read as strings and parsed individually,
# so one malformed field does not affect the others.
_PROVIDER_RECORD_SCHEMA = """struct<
    _location string, _station_id string, _city string, _place string,
    _coordinates string, _date string, _temperature string, _humidity string, _precipitation string
>"""


@dataclass(frozen=True)
class IngestResult:
    """Parsed `weather` rows, and the `unusable` responses with their `failure` reason.

    `overflow` holds the weather rows beyond `max_records`, or is None if no limit was set.
    """

    weather: DataFrame
    unusable: DataFrame
    overflow: DataFrame | None

    def set_overflow_aside(self, path: str) -> DataFrame:
        """Write any overflow rows to `path` and return the weather rows within the limit."""
        if self.overflow is not None:
            write_parquet(self.overflow, path)
        return self.weather


def parse_responses(
    responses_df: DataFrame, record_type: str = "struct<>"
) -> DataFrame:
    """Return one row per response, adding `outcome` and replacing `body` with `elements`.

    `elements` is the body's full array, or null if there is none. Objects are parsed from tagged
    JSON as `record_type`; other elements become null.
    """
    status = F.col("status")
    body = F.col("body")
    element_count = F.array_size("elements")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(element_count > EXPECTED_MAX_RECORDS, "over_cap")
        .when(element_count > 0, "ok")
        .when(element_count == 0, "empty")
        .when(is_json(body), "unexpected_shape")
        .otherwise("not_json")
    )
    masked_df = responses_df.withColumn("body", F.when(status == HTTP_OK, body))
    return (
        ensure_min_parallelism(drop_copies(masked_df, "response_id"), scan=responses_df)
        .withColumn("body", tag_strings(body))
        .withColumn("elements", parse_object_list(body, "results", record_type))
        .withColumn("outcome", outcome)
        .drop("body")
    )


def response_records(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one weather row per record, or one `failure` row if it has none.

    `position` is the record's 1-based array index. Records without a timestamp default to the
    request's `date_from`. Missing measures remain null, and zero is a valid value.
    """
    indexed_elements = F.transform(
        "elements",
        lambda record, index: F.struct(
            (index + 1).alias("position"), record.alias("record")
        ),
    )
    exploded_records = F.inline_outer(
        F.filter(indexed_elements, lambda element: element.record.isNotNull())
    )
    nested_columns = {
        "place": as_object(
            F.col("record._coordinates"), "_latitude string, _longitude string"
        ),
        "time": as_object(F.col("record._date"), "_utc string"),
    }
    parsed_df = parse_responses(responses_df, _PROVIDER_RECORD_SCHEMA)
    records_df = parsed_df.select(
        "response_id", "date_from", "outcome", exploded_records
    ).withColumns(nested_columns)
    numeric_columns = {
        "lat": F.col("place._latitude"),
        "lon": F.col("place._longitude"),
        "temp_c": F.col("record._temperature"),
        "humidity": F.col("record._humidity"),
        "precip_mm": F.col("record._precipitation"),
    }
    string_columns = {
        "station_id": _coalesce_text("record._location", "record._station_id"),
        "city": _coalesce_text("record._city", "record._place"),
        "stamp": as_text(F.col("time._utc")),
        **{name: unquoted(value) for name, value in numeric_columns.items()},
    }
    timestamp = F.col("stamp")
    outcome = F.col("outcome")
    failure = F.when(outcome.isin(*FAILURES), outcome).when(
        F.isnull("position"), "no_objects"
    )
    return records_df.withColumns(string_columns).select(
        "response_id",
        "position",
        "station_id",
        F.when(timestamp != "", parse_day(timestamp))
        .otherwise(F.col("date_from"))
        .alias("date"),
        city_or_unknown("city").alias("city"),
        *[parse_number(F.col(name)).alias(name) for name in numeric_columns],
        failure.alias("failure"),
    )


def api_weather(responses_df: DataFrame) -> DataFrame:
    """Return all weather rows without staging them, for query plans that read them only once."""
    return _split(response_records(responses_df), None).weather


def ingest_responses(
    responses_df: DataFrame,
    workspace: Workspace,
    max_records: int | None = None,
    select: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> IngestResult:
    """Parse responses once, log ingestion metrics, and stage the rows that pass the `select` filter.

    If `max_records` is set, records beyond that position are counted and returned as overflow.
    """
    failure = F.col("failure")
    observation = Observation()
    records_df = response_records(responses_df).observe(
        observation,
        F.count("position").alias("records"),
        F.count_if(_exceeds_record_limit(max_records)).alias("overflow"),
        *[F.count_if(failure == reason).alias(reason) for reason in FAILURES],
    )
    staged_df = workspace.stage(select(records_df), "records")
    counts = observation.get
    log_event("responses_ingested", records=counts["records"] - counts["overflow"])
    if overflow_count := counts["overflow"]:
        log_event(
            "records_over_limit",
            level=logging.WARNING,
            records=overflow_count,
            limit=max_records,
        )
    if failure_counts := {
        reason: counts[reason] for reason in FAILURES if counts[reason]
    }:
        log_event("responses_without_records", level=logging.WARNING, **failure_counts)
    return _split(staged_df, max_records)


def _split(records_df: DataFrame, max_records: int | None) -> IngestResult:
    is_failure = F.col("failure").isNotNull()
    weather_df = records_df.where(~is_failure).drop("failure")
    return IngestResult(
        weather=weather_df.where(~_exceeds_record_limit(max_records)),
        unusable=records_df.where(is_failure).select("response_id", "failure"),
        overflow=(
            None
            if max_records is None
            else weather_df.where(_exceeds_record_limit(max_records))
        ),
    )


def _exceeds_record_limit(max_records: int | None) -> Column:
    return F.lit(False) if max_records is None else F.col("position") > max_records


def _coalesce_text(*fields: str) -> Column:
    return first_non_empty(*[as_text(F.col(field)) for field in fields])
