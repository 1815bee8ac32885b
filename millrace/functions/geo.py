"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from millrace.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0
KILOMETRES_PER_UNIT = {"km": 1.0, "mi": 1.609344}


def great_circle_distance(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null or non-finite."""
    if unit not in KILOMETRES_PER_UNIT:
        raise ValueError(
            f"unit must be one of {sorted(KILOMETRES_PER_UNIT)}, not {unit!r}"
        )
    lat1 = radians(from_latitude)
    lat2 = radians(to_latitude)
    delta_lon = radians(to_longitude) - radians(from_longitude)
    hav_central_angle = _haversine(lat2 - lat1) + cos(lat1) * cos(lat2) * _haversine(
        delta_lon
    )
    # Floating-point error can push the value just outside [0, 1], where asin(sqrt(x)) is undefined.
    clamped = when(
        hav_central_angle < 2, greatest(lit(0.0), least(lit(1.0), hav_central_angle))
    )
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM) / KILOMETRES_PER_UNIT[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
