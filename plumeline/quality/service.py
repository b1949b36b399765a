"""Weather API audits: failed requests, schema drift and reconciliation with stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.json_values import as_text, json_type, deduplicate_entries
from plumeline.operators.dedup import keep_last
from plumeline.plans.enrichment import deduplicate_weather, weather_order_columns
from plumeline.schemas import STATION_DAY
from plumeline.sources.responses import HTTP_OK, parse_responses

CELSIUS_TOLERANCE = 0.001


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the attempt count and final outcome of each request."""
    attempts = parse_responses(responses).select(
        "request_id",
        "attempt",
        "response_id",
        F.col("status").alias("final_status"),
        "outcome",
        F.array_size("elements").alias("elements"),
    )
    last_attempts = keep_last(
        attempts, ["request_id"], ["attempt", "response_id"], count_as="attempts"
    )
    return last_attempts.select(
        "request_id", "attempts", "final_status", "outcome", "elements"
    )


def field_profile(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last fetch dates per top-level key and JSON type."""
    ok_responses = responses.where(F.col("status") == HTTP_OK)
    return (
        parse_responses(ok_responses, record_type="map<string, string>")
        .select(
            F.to_date("fetched_at").alias("day"),
            F.explode_outer("elements").alias("record"),
        )
        .select("day", F.inline(deduplicate_entries(F.col("record"))))
        .groupBy(
            as_text(F.col("key")).alias("field"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )


def reconcile_weather(
    api_weather: DataFrame,
    stored_weather: DataFrame,
    tolerance: float = CELSIUS_TOLERANCE,
) -> DataFrame:
    """Return station-days present in only one weather table or whose temperatures differ."""

    def prepare_for_join(weather: DataFrame, source: str) -> DataFrame:
        deduplicated = deduplicate_weather(
            weather.select(*weather_order_columns(weather), *STATION_DAY, "temp_c")
        )
        temperature = F.col("temp_c").alias(f"{source}_temp_c")
        return deduplicated.select(
            *STATION_DAY, temperature, F.lit(True).alias(f"in_{source}")
        )

    stored_temp = F.col("stored_temp_c")
    api_temp = F.col("api_temp_c")
    is_mismatch = (stored_temp.isNull() != api_temp.isNull()) | (
        F.abs(stored_temp - api_temp) > tolerance
    )
    finding = (
        F.when(F.col("in_stored").isNull(), "api_only")
        .when(F.col("in_api").isNull(), "stored_only")
        .when(is_mismatch, "differs")
    )
    joined = prepare_for_join(api_weather, "api").join(
        prepare_for_join(stored_weather, "stored"), STATION_DAY, "full"
    )
    comparison = joined.select(
        *STATION_DAY, finding.alias("finding"), api_temp, stored_temp
    )
    return comparison.where(F.col("finding").isNotNull())
