"""Structured log events: one JSON object per line, on the `plumeline` logger."""

import json
import logging
from datetime import datetime, timezone

_LOGGER = logging.getLogger("plumeline")


def log_event(event: str, *, level: int = logging.INFO, **fields: object) -> None:
    """Log a job event as JSON that a log collector can index."""
    metadata = {
        "time": datetime.now(timezone.utc).isoformat(),
        "level": logging.getLevelName(level),
    }
    _LOGGER.log(level, json.dumps({**metadata, "event": event, **fields}, default=str))


def log_to_stderr(level: str) -> None:
    """Set the log level and add a stderr handler unless the application has configured logging."""
    _LOGGER.setLevel(level)
    if not _LOGGER.hasHandlers():
        _LOGGER.addHandler(logging.StreamHandler())
