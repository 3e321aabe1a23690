"""Stateless row operators: projections, filters, tags, routes and text splits.

None of them shuffles; they run unchanged on batch tables and on streams and
fuse into one whole-stage-codegen span with the scan below them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo, numbers, text


def map_project(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row out per row in, with new or replaced columns."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def explode_chars(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """One row per character of ``col``'s text, with 0-based ``pos`` and ``ch``."""
    txt = F.col(col).cast("string")
    return (df.where(txt.isNotNull())
            .select(*keep, F.posexplode(F.split(txt, "")).alias("pos", "ch")))


def normalize_lines(df: DataFrame, col: str, prefix: str = ">>> ", out: str = "out") -> DataFrame:
    """Upper-case each line and put ``prefix`` in front of it."""
    return df.withColumn(out, text.shout(col, prefix))


def tokenize(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """One row per lower-case token with its 0-based ``pos`` (see ``functions.text``)."""
    return df.select(*keep, F.posexplode(text.tokens(col)).alias("pos", "word"))


def tag_rows(df: DataFrame, tags: Mapping[str, Column], out: str = "tags") -> DataFrame:
    """Zero or more tags per row, in the mapping's order."""
    arr = F.array(*[F.when(pred, F.lit(tag)) for tag, pred in tags.items()])
    return df.withColumn(out, F.array_compact(arr))


def divisibility_tags(df: DataFrame, col: str, out: str = "tags") -> DataFrame:
    return tag_rows(df, {t: numbers.divisible_by(col, d) for t, d in numbers.DIVISOR_TAGS.items()},
                    out)


def has_tag(*tags: str, col: str = "tags") -> Column:
    """True for a row that holds any of ``tags``; a row with several still counts once."""
    return F.arrays_overlap(F.col(col), F.array(*map(F.lit, tags)))


def route_rows(df: DataFrame, routes: Mapping[str, tuple[Column, Column]],
               keep: Sequence[str]) -> dict[str, DataFrame]:
    """Split one input into named outputs, each with its own filter and result.

    ``routes`` maps a route name to (predicate, result expression). A row may
    take several routes. Each output is its own DataFrame, so each can go to
    its own sink.
    """
    return {name: df.where(pred).select(*keep[:1], F.lit(name).alias("route"), *keep[1:],
                                        res.alias("result"))
            for name, (pred, res) in routes.items()}


def validate_lines(df: DataFrame, col: str, out: str = "valid") -> DataFrame:
    """Mark each login request valid when it has the whole-string ``user,password`` form."""
    return df.withColumn(out, text.valid_login(col))


def parse_key_value(df: DataFrame, col: str, sep: str = ",",
                    key: str = "username", value: str = "password") -> DataFrame:
    """Re-key a ``key<sep>value`` record from its payload."""
    return (df.withColumn(key, F.split_part(F.col(col), F.lit(sep), F.lit(1)))
            .withColumn(value, F.split_part(F.col(col), F.lit(sep), F.lit(2))))


def key_by_initial(df: DataFrame, col: str, key: str = "key") -> DataFrame:
    """Key each line by its first character (``''`` for an empty line)."""
    return df.withColumn(key, text.first_char(col))


def geofence_filter(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Keep a ride event only if both its start and its end point lie in the area."""
    return rides.where(geo.in_area_filter("start_lon", "start_lat", grid)
                       & geo.in_area_filter("end_lon", "end_lat", grid))


def ride_event_time() -> Column:
    """A ride event's time: ``start_time`` for a START, ``end_time`` for an END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def assign_grid_cell(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Cell of the START's pick-up or the END's drop-off, and the cell's centre."""
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    with_cell = rides.withColumn("cell", geo.grid_cell(lon, lat, grid))
    clon, clat = geo.cell_centre("cell", grid)
    return with_cell.withColumn("cell_lon", clon).withColumn("cell_lat", clat)
