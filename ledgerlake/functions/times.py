"""Helpers for timezone-naive timestamps interpreted as UTC. None depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    elapsed = timestamp - time_literal(datetime(1970, 1, 1))
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def millis_between(start: Column, end: Column) -> Column:
    """Return the whole milliseconds elapsed from ``start`` to a later ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.001' SECOND"))
