"""Instants, run timestamps and generated ids.

A run uses two clocks: ``as_of`` selects open cycles, ``run_ts`` stamps the
events it writes.  Both are fixed once per run and passed as literals, so a
plan evaluated twice sees the same instant.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-05-22 12:00:00"


def to_utc(value: str | datetime | None) -> datetime:
    """Parse ``value`` as a UTC instant; ``None`` is the current time (ms precision)."""
    if value is None:
        now = datetime.now(timezone.utc)
        return now.replace(microsecond=(now.microsecond // 1000) * 1000)
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def ts_lit(value: str | datetime | None) -> Column:
    """A timestamp literal for the UTC instant ``value``."""
    return F.lit(to_utc(value)).cast("timestamp")


def new_uuid() -> Column:
    """A random UUID per row, as text."""
    return F.expr("uuid()")


def utc_date(col: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
