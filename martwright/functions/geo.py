"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371


def great_circle_km(
    lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column
) -> Column:
    """Return the symmetric great-circle distance in km between two points given in degrees.

    Returns null if any coordinate is null or non-finite. The haversines to the second point and to
    its antipode sum to 1. Using both is numerically stable for identical and antipodal points,
    where `acos` loses precision or receives an out-of-domain argument.
    """
    cos_lat_product = cos(radians(lat_1)) * cos(radians(lat_2))
    delta_lon = F.abs(lon_1 - lon_2)
    hav_point = _haversine(F.abs(lat_1 - lat_2)) + cos_lat_product * _haversine(
        delta_lon
    )
    hav_antipode = _haversine(lat_1 + lat_2) + cos_lat_product * _haversine(
        180 - delta_lon
    )
    central_angle = 2 * atan2(sqrt(F.abs(hav_point)), sqrt(F.abs(hav_antipode)))
    return nanvl(central_angle * EARTH_RADIUS_KM, lit(None))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
