"""Geospatial functions for coordinates, distances and grid indexing."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def valid_position(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range (inclusive). NaN is invalid, and null returns null."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the haversine slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def point_distance_m(a: Column, b: Column) -> Column:
    """Compute the distance in metres between two structs with ``lat`` and ``lon`` fields."""
    return distance_m(a["lat"], a["lon"], b["lat"], b["lon"])


def array_distance_m(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Compute ``distance_m`` on NumPy arrays inside a task."""
    lat_term = np.sin(np.radians(lat_b - lat_a) / 2) ** 2
    lon_term = np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * lon_term
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def to_ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) metres, avoiding antimeridian and polar discontinuities."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    z = EARTH_RADIUS_M * F.sin(F.radians(lat))
    return xy_radius * F.cos(F.radians(lon)), xy_radius * F.sin(F.radians(lon)), z


def cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row for a latitude, or the grid column for a longitude."""
    return F.floor(degrees * float(cells_per_degree)).cast("int")


def cell_id(lat: Column, lon: Column, cells_per_degree: int) -> Column:
    """Encode a position's grid cell as an integer ID that sorts by row, then by column."""
    y, x = (
        cell_index(degrees, cells_per_degree).cast("long") for degrees in (lat, lon)
    )
    return cell_offset(y, x) + 2**31


def cell_offset(rows: Column | int, columns: Column | int) -> Column | int:
    """Return the cell ID offset for moving ``rows`` cells north and ``columns`` cells east."""
    return rows * 2**32 + columns


def cell_coordinates(cell: Column) -> tuple[Column, Column]:
    """Decode a cell ID into its grid row and column."""
    return F.shiftright(cell, 32).cast("int"), (
        cell.bitwiseAND(2**32 - 1) - 2**31
    ).cast("int")


def tile_id(y: Column, x: Column, tile_size: int) -> Column:
    """Return a cell's tile ID, encoded like a cell ID. Tiles have ``tile_size`` cells per side."""
    return cell_offset(F.floor(y / tile_size), F.floor(x / tile_size)) + 2**31


def explode_tiles(
    df: DataFrame,
    output_col: str,
    y: tuple[Column, Column],
    x: tuple[Column, Column],
    tile_size: int,
) -> DataFrame:
    """Explode to one row per ``tile_id`` in a bounding box given as inclusive cell ranges."""
    for axis, bounds in (("_y", y), ("_x", x)):
        first, last = (F.floor(cell / tile_size) for cell in bounds)
        df = df.withColumn(axis, F.explode(F.sequence(first, last)))
    return df.withColumn(
        output_col, cell_offset(F.col("_y"), F.col("_x")) + 2**31
    ).drop("_y", "_x")
