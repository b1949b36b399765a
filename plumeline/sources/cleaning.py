"""Type conversion for raw input columns, without dropping rows or imputing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import (
    ISO_FORMAT,
    finite,
    parse_day,
    parse_day_with_formats,
    parse_number,
)
from plumeline.schemas import POLLUTANTS, READING_MEASURES, WEATHER_MEASURES, quoted

_NUMERIC_COLUMNS = {
    *READING_MEASURES,
    *POLLUTANTS,
    *WEATHER_MEASURES,
    "temp_f",
    "lat",
    "lon",
    "renewable_share",
}


def cleaned_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the conversion expression for each column that `clean` changes."""
    expressions = {}
    for name, dtype in rows.dtypes:
        if name == "date" and dtype != "date":
            expressions[name] = (
                parse_day(F.col(name)) if dtype == "string" else F.to_date(name)
            )
        elif name in _NUMERIC_COLUMNS and dtype == "string":
            expressions[name] = parse_number(F.col(name))
        elif dtype == "double":
            expressions[name] = finite(F.col(quoted(name)))
        elif name in _NUMERIC_COLUMNS or dtype == "float":
            expressions[name] = finite(F.col(quoted(name)).cast("double"))
    return expressions


def clean(rows: DataFrame) -> DataFrame:
    """Cast `date` to a date and each measure to a finite double; invalid values become null.

    Works on any input table, whether its columns are strings or already typed.
    """
    return rows.withColumns(cleaned_columns(rows))


def with_parsed_dates(rows: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse a string `date` column using the first matching format in `formats`.

    If ISO is the only format, parsing is deferred to `clean`, since filters on ISO strings can
    still be pushed down to the scan.
    """
    if list(formats) == [ISO_FORMAT] or dict(rows.dtypes)["date"] != "string":
        return rows
    return rows.withColumn("date", parse_day_with_formats(F.col("date"), formats))


def has_unparseable_date(formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Return a predicate for non-empty `date` strings that cannot be parsed with `formats`."""
    date_str = F.col("date").cast("string")
    is_non_empty_string = (
        (F.typeof("date") == "string") & date_str.isNotNull() & (date_str != "")
    )
    return is_non_empty_string & parse_day_with_formats(date_str, formats).isNull()


def require_parseable_dates(
    rows: DataFrame, formats: Sequence[str] = (ISO_FORMAT,)
) -> None:
    """Raise a `ValueError` with a sample row if any date cannot be parsed."""
    invalid_row = rows.where(has_unparseable_date(formats)).first()
    if invalid_row is not None:
        raise ValueError(
            f"unreadable date {invalid_row.date!r} in {invalid_row.asDict()}"
        )


def has_key() -> Column:
    """Return a predicate for cleaned rows with a non-null `station_id` and `date`."""
    return F.col("station_id").isNotNull() & F.col("date").isNotNull()


def without_key(rows: DataFrame) -> DataFrame:
    """Return the rows that would fail `has_key` after cleaning, preserving their raw values."""
    parsed_date = cleaned_columns(rows.select("date")).get("date", F.col("date"))
    return rows.where(F.col("station_id").isNull() | parsed_date.isNull())
