"""Distances on the globe, and the cubes of space through which near positions are joined.

Positions are joined by distance in two steps. Each position lies in one cube of
space, and each search covers the few cubes within its reach. So only positions of the
same cube are compared, which also holds at the poles and the date line.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0088
# Radius of the sphere on which neighbouring stations and events are told apart.
SPHERE_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cube(lat: str, lon: str, reach_km: float, reaches: int, shift: int = 0) -> list[Column]:
    """Numbers of the cube that lies ``shift`` reaches farther along each axis; cubes are ``reaches`` reaches wide."""
    p, q = F.radians(lat), F.radians(lon)
    # A little wider than asked, so that rounding can't hide a near position.
    reach = reach_km * 1.000001 + 1e-6
    return [F.floor((SPHERE_KM * x + shift * reach) / (reaches * reach)).cast("int") for x in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))]


def with_cube(df: DataFrame, lat: str, lon: str, reach_km: float, name: str = "cube", reaches: int = 4) -> DataFrame:
    """Add the cube of space that a position lies in."""
    return df.withColumn(name, F.concat_ws(":", *_cube(lat, lon, reach_km, reaches)))


def with_near_cubes(df: DataFrame, lat: str, lon: str, reach_km: float, name: str = "cube", reaches: int = 4) -> DataFrame:
    """Repeat each row for every cube within reach of its position: 8 at most, between 3 and 4 on average.

    Wider cubes, of more than four ``reaches``, need fewer copies but hold more positions to compare. Both sides of a join need the same.
    """
    ends = {f"_{axis}{end}": c for end, shift in ((0, -1), (1, 1)) for axis, c in zip("xyz", _cube(lat, lon, reach_km, reaches, shift))}
    near = [F.concat_ws(":", f"_x{i}", f"_y{j}", f"_z{k}") for i, j, k in product((0, 1), repeat=3)]
    return df.withColumns(ends).withColumn(name, F.explode(F.array_distinct(F.array(*near)))).drop(*ends)
