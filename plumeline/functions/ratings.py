"""Thresholds and labels for validating and classifying measures."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air-quality categories from best to worst, and the inclusive upper AQI bound of all but the last.
AQI_BUCKETS = ("Good", "Moderate", "Unhealthy for SG", "Unhealthy+")
AQI_BUCKET_LIMITS = (50, 100, 150)

# The same categories as they appear in column names.
AQI_LEVEL_NAMES = ("good", "moderate", "sensitive", "unhealthy")

# Inclusive renewable share and mean AQI thresholds for a city to be classified as aligned.
MIN_ALIGNED_SHARE = 0.5
MAX_ALIGNED_AQI = 100
ALIGNED = "Aligned"
NOT_ALIGNED = "Needs Improvement"

# Renewable share bands and their inclusive lower bounds.
SHARE_BANDS = {"low": 0.0, "medium": 0.25, "high": 0.5, "very_high": 0.75}

Ranges = Mapping[str, tuple[float, float]]

# The physically plausible range of each measure, inclusive at both ends.
PLAUSIBLE_RANGES: Ranges = {
    "aqi": (0, 500),
    "co2_ppm": (250, 5000),
    "lat": (-90, 90),
    "lon": (-180, 180),
    "temp_c": (-90, 60),
    "humidity": (0, 100),
    "precip_mm": (0, 2000),
    "renewable_share": (0, 1),
}


def get_plausible_range(
    measure: str, ranges: Ranges = PLAUSIBLE_RANGES
) -> tuple[float, float]:
    """Return the measure's range from `ranges`, falling back to `PLAUSIBLE_RANGES`."""
    return ranges.get(measure) or PLAUSIBLE_RANGES[measure]


def is_plausible(measure: str, ranges: Ranges = PLAUSIBLE_RANGES) -> Column:
    """Return whether the measure is within its plausible range, or null if it is null."""
    return F.col(measure).between(*get_plausible_range(measure, ranges))


def null_if_implausible(measure: str) -> Column:
    """Replace values outside the measure's plausible range with null."""
    return F.when(is_plausible(measure), F.col(measure))


def aqi_level(aqi: Column) -> Column:
    """Return the zero-based index of the AQI's category in `AQI_BUCKETS`; null for a null AQI."""
    return sum((aqi > limit).cast("int") for limit in AQI_BUCKET_LIMITS)


def level_label(level: Column) -> Column:
    """Return the category name for an `aqi_level` value."""
    return F.get(F.lit(list(AQI_BUCKETS)), level)


def aqi_bucket(aqi: Column, missing: str | None = AQI_BUCKETS[-1]) -> Column:
    """Return the AQI category. A null AQI maps to `missing`, by default the worst category."""
    return F.coalesce(level_label(aqi_level(aqi)), F.lit(missing))


def classify_alignment(share: Column, mean_aqi: Column) -> Column:
    """Classify clean-energy alignment by renewable share and mean AQI; nulls are not aligned."""
    is_aligned = (share >= MIN_ALIGNED_SHARE) & (mean_aqi <= MAX_ALIGNED_AQI)
    return F.when(is_aligned, ALIGNED).otherwise(NOT_ALIGNED)


def share_band(share: Column) -> Column:
    """Return the renewable share's band, or 'unknown' if it is null or outside [0, 1]."""
    band_cases = [
        F.when(share.between(lower, 1), band) for band, lower in SHARE_BANDS.items()
    ]
    return F.coalesce(*reversed(band_cases), F.lit("unknown"))
