"""Column expressions for zip prefixes, address labels and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    concat,
    cos,
    greatest,
    length,
    lit,
    lpad,
    radians,
    sin,
    sqrt,
)

ZIP_PREFIX_WIDTH = 5
EARTH_RADIUS_KM = 6371.0


def padded_zip(prefix: Column | str) -> Column:
    """Restore the leading zeros of a zip prefix. Longer prefixes are not truncated."""
    return lpad(prefix, greatest(length(prefix), lit(ZIP_PREFIX_WIDTH)), "0")


def location_label(city: Column | str, state: Column | str) -> Column:
    """Format a location as `city, state`, returning null if either is null."""
    return concat(city, lit(", "), state)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between `lat`/`lng` structs in degrees. Nulls propagate."""
    start_lat = radians(start["lat"])
    end_lat = radians(end["lat"])
    sin_half_dlat = sin((end_lat - start_lat) / 2)
    sin_half_dlng = sin(radians(end["lng"] - start["lng"]) / 2)
    haversine = sin_half_dlat**2 + cos(start_lat) * cos(end_lat) * sin_half_dlng**2
    # `abs` guards against floating-point error pushing the haversine just outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
