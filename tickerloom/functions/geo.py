"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi"
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(
            f"Unknown distance unit {unit!r}; choose one of {', '.join(UNITS_PER_MILE)}."
        )

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    # Floating-point error can push antipodal or identical points just outside the domain of asin and sqrt.
    clamped = when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_MILES) * UNITS_PER_MILE[unit]
