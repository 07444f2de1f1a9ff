"""The latitude/longitude grid that trips and venues are binned onto.

Cells are numbered row-major from the south-west corner of a box.  The
arithmetic is done in IEEE doubles and truncated toward zero, so a point on
a cell edge lands where double arithmetic puts it, and points outside the
box still get a (possibly aliased or negative) id; callers filter with
``contains`` first when they want only cells on the grid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    # Default box and steps: lower Manhattan to Harlem, 0.002 deg of
    # latitude by 0.001 deg of longitude per cell (75 rows by 120 columns).
    lat_min: float = 40.7
    lat_max: float = 40.85
    lon_min: float = -74.02
    lon_max: float = -73.9
    lat_step: float = 0.002
    lon_step: float = 0.001

    @property
    def cols(self) -> int:
        """Cells per row: the box width in steps, rounded."""
        return int(round((self.lon_max - self.lon_min) / self.lon_step))

    @property
    def rows(self) -> int:
        """Rows a point inside the box can fall in (the far edge included)."""
        return int((self.lat_max - self.lat_min) / self.lat_step) + 1

    @property
    def max_cells(self) -> int:
        """Upper bound on distinct cells inside the box.

        Used to justify broadcasting per-cell aggregates: their size is a
        property of the grid, not of the data volume.
        """
        return self.rows * (self.cols + 1)

    def row(self, lat: Column) -> Column:
        return ((lat - F.lit(self.lat_min)) / F.lit(self.lat_step)).try_cast("bigint")

    def col(self, lon: Column) -> Column:
        return ((lon - F.lit(self.lon_min)) / F.lit(self.lon_step)).try_cast("bigint")

    def cell(self, lat: Column | str, lon: Column | str) -> Column:
        """Cell id of a point; null when either coordinate is null."""
        lat, lon = _c(lat), _c(lon)
        return (self.row(lat) * F.lit(self.cols) + self.col(lon)).try_cast("int")

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        """Inclusive box test; null for a null coordinate, which every filter drops.

        Kept as plain range predicates so the Parquet reader can skip row
        groups and pages outside the box.
        """
        lat, lon = _c(lat), _c(lon)
        return (lat >= F.lit(self.lat_min)) & (lat <= F.lit(self.lat_max)) & (lon >= F.lit(self.lon_min)) & (
            lon <= F.lit(self.lon_max)
        )

    def corner_lat(self, grid_id: Column | str) -> Column:
        """Latitude of a cell's south-west corner."""
        g = _c(grid_id).cast("bigint")
        return F.lit(self.lat_min) + F.lit(self.lat_step) * F.floor(g / F.lit(self.cols)).cast("double")

    def corner_lon(self, grid_id: Column | str) -> Column:
        """Longitude of a cell's south-west corner."""
        g = _c(grid_id).cast("bigint")
        return F.lit(self.lon_min) + F.lit(self.lon_step) * F.pmod(g, F.lit(self.cols)).cast("double")

    def cell_row(self, grid_id: Column | str) -> Column:
        return F.floor(_c(grid_id) / F.lit(self.cols)).cast("int")

    def cell_col(self, grid_id: Column | str) -> Column:
        return F.pmod(_c(grid_id), F.lit(self.cols)).cast("int")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


DEFAULT_GRID = Grid()
