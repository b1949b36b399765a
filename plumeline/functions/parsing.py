"""Parse numbers, dates and names from loosely typed values."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.schemas import UNKNOWN_CITY

# Spark's casts are more lenient than these patterns: they accept "12d", "NaN" and "2024-1".
_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_STARTS_WITH_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Matches one item of a comma-separated list, excluding surrounding whitespace.
_LIST_ITEM = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"

ISO_FORMAT = "yyyy-MM-dd"

_DATE_LENGTH = len(ISO_FORMAT)
_DATE_FIELDS = ISO_FORMAT.split("-")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate into averages."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, or return null. Allows surrounding spaces, a sign and an exponent."""
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_day(text: Column) -> Column:
    """Parse the yyyy-MM-dd date at the start of `text`, or return null.

    Any trailing time or zone offset is ignored because stations report their local date.
    """
    prefix = F.substring(text, 1, _DATE_LENGTH)
    return F.when(text.rlike(_STARTS_WITH_DATE), prefix.try_cast("date"))


def parse_day_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a leading date like `parse_day`, using the first format that yields a valid date.

    Each format must contain yyyy, MM and dd exactly once, in any order and with any separators.
    """

    def to_iso(fmt: str) -> Column:
        parts = re.split(f"({'|'.join(_DATE_FIELDS)})", fmt)
        fields = parts[1::2]
        if sorted(fields) != sorted(_DATE_FIELDS):
            raise ValueError(
                f"the date format {fmt!r} must hold yyyy, MM and dd once each"
            )
        pattern = [
            f"([0-9]{{{len(p)}}})" if p in fields else re.escape(p) for p in parts
        ]
        pattern = rf"\A{''.join(pattern)}"
        prefix = F.substring(text, 1, len(fmt))
        replacement = "-".join(f"${fields.index(field) + 1}" for field in _DATE_FIELDS)
        return F.when(
            prefix.rlike(pattern), F.regexp_replace(prefix, pattern, replacement)
        )

    candidates = [text if fmt == ISO_FORMAT else to_iso(fmt) for fmt in formats]
    return F.coalesce(*map(parse_day, candidates))


def parse_exact_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date with no trailing characters, or return null."""
    return F.when(F.length(text) == _DATE_LENGTH, parse_day(text))


def is_blank(text: Column) -> Column:
    """Return whether `text` is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def first_non_empty(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*[F.when(text != "", text) for text in texts])


def city_or_unknown(*cities: Column | str) -> Column:
    """Return the first non-null city, defaulting to 'Unknown'. Empty strings are preserved."""
    return F.coalesce(*cities, F.lit(UNKNOWN_CITY))


def is_known_city(city: Column) -> Column:
    """Return whether `city` is not null, empty or 'Unknown', so its stations are comparable."""
    return city.isNotNull() & ~city.isin("", UNKNOWN_CITY)


def split_names(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty names, keeping order and duplicates."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_LIST_ITEM), 0)
