"""Distances on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(a: Column, b: Column) -> Column:
    """The distance between two points ``[longitude, latitude]`` in degrees; null if one of the numbers is missing."""
    (lon_a, lat_a), (lon_b, lat_b) = ((F.radians(F.get(point, F.lit(0))), F.radians(F.get(point, F.lit(1)))) for point in (a, b))
    half_chord = (F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2))
                  + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), F.lit(2)))
    # Rounding may take opposite points slightly over one.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def path_km(path: Column) -> Column:
    """The length of a list of points; neighbours of which one is missing or incomplete add nothing."""
    following = F.slice(path, 2, F.greatest(F.size(path), F.lit(1)))
    legs = F.zip_with(path, following, lambda a, b: F.coalesce(great_circle_km(a, b), F.lit(0.0)))
    return F.coalesce(F.aggregate(legs, F.lit(0.0), lambda total, leg: total + leg), F.lit(0.0))
