"""City area and grid cells for ride events.

The area is a box of longitude -74.30 to -73.70 and latitude 40.50 to 40.90,
bounds inclusive, cut into 0.01-degree cells: 60 columns by 40 rows, numbered
``row * 60 + col`` from the south-west corner. Points are binned in integer
microdegrees, so the result does not depend on floating-point rounding; points
on the north or east edge go into the last row or column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    min_lon: float = -74.30
    max_lon: float = -73.70
    min_lat: float = 40.50
    max_lat: float = 40.90
    cell_deg: float = 0.01

    @property
    def cols(self) -> int:
        return round((self.max_lon - self.min_lon) / self.cell_deg)

    @property
    def rows(self) -> int:
        return round((self.max_lat - self.min_lat) / self.cell_deg)

    @property
    def cell_micro(self) -> int:
        return round(self.cell_deg * 1_000_000)


CITY = Grid()


def in_area(lon: str | Column, lat: str | Column, grid: Grid = CITY) -> Column:
    """True when the point lies in the box; a null coordinate is outside."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    inside = (lo.between(grid.min_lon, grid.max_lon) & la.between(grid.min_lat, grid.max_lat))
    return F.coalesce(inside, F.lit(False))


def in_area_filter(lon: str, lat: str, grid: Grid = CITY) -> Column:
    """The same test as plain range predicates on the columns, for ``where``: a
    null coordinate makes it null, which drops the row, and the comparisons
    reach the parquet scan as pushed filters."""
    return (F.col(lon).between(grid.min_lon, grid.max_lon)
            & F.col(lat).between(grid.min_lat, grid.max_lat))


def _micro(c: Column) -> Column:
    return F.round(c * 1_000_000).cast("long")


def grid_col(lon: str | Column, grid: Grid = CITY) -> Column:
    lo = F.col(lon) if isinstance(lon, str) else lon
    raw = F.floor((_micro(lo) - round(grid.min_lon * 1_000_000)) / grid.cell_micro)
    return F.least(raw, F.lit(grid.cols - 1)).cast("int")


def grid_row(lat: str | Column, grid: Grid = CITY) -> Column:
    la = F.col(lat) if isinstance(lat, str) else lat
    raw = F.floor((_micro(la) - round(grid.min_lat * 1_000_000)) / grid.cell_micro)
    return F.least(raw, F.lit(grid.rows - 1)).cast("int")


def grid_cell(lon: str | Column, lat: str | Column, grid: Grid = CITY) -> Column:
    return (grid_row(lat, grid) * grid.cols + grid_col(lon, grid)).cast("int")


def cell_centre(cell: str | Column, grid: Grid = CITY) -> tuple[Column, Column]:
    """Longitude and latitude of a cell's centre."""
    c = F.col(cell) if isinstance(cell, str) else cell
    col = c % grid.cols
    row = F.floor(c / grid.cols)
    return (F.lit(grid.min_lon) + (col + 0.5) * grid.cell_deg,
            F.lit(grid.min_lat) + (row + 0.5) * grid.cell_deg)
