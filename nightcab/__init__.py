"""nightcab: night-time taxi hotspot analytics on Spark.

The library bins taxi trips and venues onto a latitude/longitude grid, joins
them into per-cell statistics, ranks the busiest cells at night and fits
models that relate tipping to traffic and venue ratings.  Every step is a
DataFrame plan; see README.md for the map of modules.
"""

from nightcab.functions.grid import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]
