"""Row-level validation rules. A null measure counts as missing data, not as a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.events import log_event
from plumeline.functions.parsing import is_blank
from plumeline.functions.ratings import (
    PLAUSIBLE_RANGES,
    Ranges,
    is_plausible,
    get_plausible_range,
)
from plumeline.functions.units import to_fahrenheit
from plumeline.operators.joins import Lookup
from plumeline.plans.enrichment import deduplicate_shares
from plumeline.schemas import POLLUTANTS, WEATHER_MEASURES
from plumeline.sinks.files import write_parquet
from plumeline.sources.cleaning import cleaned_columns

FAHRENHEIT_TOLERANCE = 1e-6


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules whose condition is true, in order; empty for a valid row."""
    names = [
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return F.array_remove(F.array(*names), "")


def validate_readings(raw: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES) -> DataFrame:
    """Add `violations` and a `typed` struct of cleaned values to raw readings.

    The rules cover invalid keys, unparseable numbers and out-of-range values.
    """
    cleaned = {"date": F.col("date"), **cleaned_columns(raw)}
    typed = F.col("typed")
    rules = {"station_id": is_blank(F.col("station_id")), "date": typed.date.isNull()}
    for prefix, name in (("aqi", "aqi"), ("co2", "co2_ppm")):
        rules[f"{prefix}_text"] = F.col(name).isNotNull() & typed[name].isNull()
        rules[f"{prefix}_range"] = ~typed[name].between(
            *get_plausible_range(name, ranges)
        )
    rules |= {name: typed[name] < 0 for name in POLLUTANTS if name in cleaned}
    typed_struct = F.struct(*[value.alias(name) for name, value in cleaned.items()])
    return raw.withColumn("typed", typed_struct).withColumn(
        "violations", violated_rules(rules)
    )


def quarantine_readings(
    raw: DataFrame, output_dir: str, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Validate and write the readings, and return the quarantined rows.

    Valid rows go to `<output_dir>/accepted` typed, and invalid rows to `<output_dir>/quarantine`
    with their raw values.
    """
    # Spark does not push filters below an observed metric. Pushdown here would re-parse every
    # value for each rule that the filter references.
    validated = validate_readings(raw, ranges).observe(
        "checked", F.count("*").alias("readings")
    )
    is_valid = F.array_size("violations") == 0
    typed_columns = {
        name: F.col("typed")[name] for name in validated.schema["typed"].dataType.names
    }
    accepted = (
        validated.where(is_valid).withColumns(typed_columns).drop("typed", "violations")
    )
    rejected = validated.where(~is_valid).drop("typed")
    counts = run_concurrently(
        raw.sparkSession,
        accepted=lambda: write_parquet(accepted, f"{output_dir}/accepted"),
        quarantined=lambda: write_parquet(rejected, f"{output_dir}/quarantine"),
    )
    log_event("readings_validated", **counts)
    return raw.sparkSession.read.schema(rejected.schema).parquet(
        f"{output_dir}/quarantine"
    )


def with_weather_violations(
    weather: DataFrame, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Add `violations` (the out-of-range column names) and `is_valid` to typed weather rows."""
    columns = [
        name for name in ("lat", "lon", *WEATHER_MEASURES) if name in weather.columns
    ]
    violations = violated_rules({name: ~is_plausible(name, ranges) for name in columns})
    validated = weather.withColumn("violations", violations)
    return validated.withColumn("is_valid", F.array_size("violations") == 0)


def with_share_violations(shares: DataFrame) -> DataFrame:
    """Add `violations` to typed share rows, including duplicate cities and conflicting shares."""
    share = F.col("renewable_share")
    first_per_city = deduplicate_shares(shares).select(
        "city", F.col("line_no").alias("first_line"), share.alias("first_share")
    )
    is_duplicate = F.col("line_no") > F.col("first_line")
    rules = {
        "no_city": is_blank(F.col("city")),
        "no_share": share.isNull(),
        "range": ~is_plausible("renewable_share"),
        "repeated": is_duplicate,
        "conflict": is_duplicate & ~share.eqNullSafe(F.col("first_share")),
    }
    joined = Lookup(first_per_city, ["city"]).attach(shares, spread_by=["line_no"])
    return joined.select(*shares.columns, violated_rules(rules).alias("violations"))


def inconsistent_temperatures(
    weather: DataFrame, tolerance: float = FAHRENHEIT_TOLERANCE
) -> DataFrame:
    """Return rows where `temp_c` and `temp_f` are inconsistent, with `expected_f` and `problem`."""
    celsius = F.col("temp_c")
    fahrenheit = F.col("temp_f")
    problem = (
        F.when(celsius.isNotNull() & fahrenheit.isNull(), "missing_f")
        .when(celsius.isNull() & fahrenheit.isNotNull(), "missing_c")
        .when(F.abs(fahrenheit - F.col("expected_f")) > tolerance, "mismatch")
    )
    with_expected = weather.withColumn("expected_f", to_fahrenheit(celsius))
    return with_expected.withColumn("problem", problem).where(
        F.col("problem").isNotNull()
    )
