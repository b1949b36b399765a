"""Fallback to the next source when one is missing, empty or unreadable.

Sources map names to readers in priority order. Each is validated with one full scan that writes
nothing, so a partially corrupt source is skipped entirely instead of failing the job later. Skipped
sources are logged with the reason. Errors not caused by the source are re-raised.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.functions.dates import is_date_in, is_date_not_in
from plumeline.operators.stacking import union_by_name
from plumeline.schemas import SchemaError, UnreadableSourceError

Readers = Mapping[str, Callable[[], DataFrame]]

# Maps Spark's input file error conditions to the reason for skipping a source.
_SKIP_REASON_BY_CONDITION = {
    "PATH_NOT_FOUND": "absent",
    "UNABLE_TO_INFER_SCHEMA": "empty",
    "FAILED_READ_FILE": "unreadable",
    "CANNOT_READ_FILE_FOOTER": "unreadable",
}


class NoUsableSourceError(RuntimeError):
    """Every source is missing, empty or unreadable."""


class _EmptySourceError(Exception):
    """A source has no rows."""


def first_source_per_day(sources: Readers, scratch: str) -> DataFrame:
    """Return each date's rows from the first source with data for it, adding a `source` column.

    Rows with a null date are dropped. `scratch` is the directory for intermediate results; read
    failures there are never treated as source errors.
    """
    selected_dfs: list[DataFrame] = []
    covered_days: list[date] = []
    skipped: dict[str, str] = {}
    for name, read_source in sources.items():
        with _skip_if_unusable(name, skipped, scratch):
            df = read_source()
            new_days = _force_full_scan(
                df.where(is_date_not_in(covered_days)), F.collect_set("date")
            )
            if not new_days and df.isEmpty():
                raise _EmptySourceError("it has no rows")
            selected_dfs.append(
                df.where(is_date_in(new_days)).select(F.lit(name).alias("source"), "*")
            )
            covered_days += new_days
            log_event("source_used", source=name, days=len(new_days))
    if not selected_dfs:
        raise NoUsableSourceError(f"no source has any row: {skipped}")
    return union_by_name(*selected_dfs)


def first_non_empty_source(sources: Readers, scratch: str) -> DataFrame:
    """Return all rows from the first readable, non-empty source."""
    skipped: dict[str, str] = {}
    for name, read_source in sources.items():
        with _skip_if_unusable(name, skipped, scratch):
            df = read_source()
            if not (row_count := _force_full_scan(df, F.count("*"))):
                raise _EmptySourceError("it has no rows")
            log_event("source_used", source=name, rows=row_count)
            return df
    raise NoUsableSourceError(f"no source has any row: {skipped}")


def _force_full_scan(df: DataFrame, metric: Column):
    """Decode every value in `df` with a no-op write and return the observed `metric`."""
    observation = Observation()
    df.observe(observation, metric.alias("value")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["value"]


@contextmanager
def _skip_if_unusable(
    name: str, skipped: dict[str, str], scratch: str
) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        if not (reason := _get_skip_reason(error, scratch)):
            raise
        skipped[name], detail = reason, " ".join(str(error).splitlines()[:2])
        log_event(
            "source_skipped",
            level=logging.WARNING,
            source=name,
            reason=reason,
            why=detail,
        )


def _get_skip_reason(error: Exception, scratch: str) -> str | None:
    """Classify a source error as 'absent', 'empty' or 'unreadable'; return None for other errors."""
    if isinstance(error, _EmptySourceError):
        return "empty"
    if isinstance(error, FileNotFoundError):
        return "absent"
    if isinstance(error, (SchemaError, UnreadableSourceError)):
        return "unreadable"
    scratch_name = scratch.rpartition("/")[2]
    if isinstance(error, (PySparkException, Py4JJavaError)) and scratch_name not in str(
        error
    ):
        reasons = [
            reason
            for condition, reason in _SKIP_REASON_BY_CONDITION.items()
            if condition in str(error)
        ]
        return reasons[0] if reasons else None
    return None
