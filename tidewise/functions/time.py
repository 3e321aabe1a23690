"""Event-time helpers: epoch-aligned windows labelled by their end, and time buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tumbling(ts: str | Column, size: str) -> Column:
    """Half-open tumbling window aligned to the epoch (a struct of start and end)."""
    return F.window(_c(ts), size)


def sliding(ts: str | Column, size: str, slide: str) -> Column:
    return F.window(_c(ts), size, slide)


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_c(ts))


def time_bucket(ts: str | Column, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    return F.floor(micros(ts) / F.lit(width_us)).cast("long")


def value_bucket(col: str | Column, width: int) -> Column:
    return F.floor(_c(col) / F.lit(width)).cast("long")


SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def slice_width(df: DataFrame, ts: str, rows: int = 1_000_000, widest: int = MINUTE_US) -> int:
    """Microseconds of a time slice that holds about ``rows`` rows of ``df``, at most ``widest``.

    Slices so get shorter, not fuller, as a table grows. It reads the column ``ts`` once.
    """
    found = df.agg(F.count(ts).alias("n"), (F.max(micros(ts)) - F.min(micros(ts))).alias("span")).first()
    return max(1, min(widest, found.span * rows // found.n)) if found.n and found.span else widest
