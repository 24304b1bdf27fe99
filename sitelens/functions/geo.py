"""Great-circle distance and grid helpers as native Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for site features (km).
EARTH_RADIUS_KM = 6371.0088
# Rounded earth radius used for districts and zones (km).
DISTRICT_EARTH_RADIUS_KM = 6371.0

# The study box, inclusive: latitude and longitude bounds in degrees.
STUDY_BOX = {"lat_min": 37.4, "lat_max": 37.7, "lon_min": 126.7, "lon_max": 127.3}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; the arcsine argument is clamped to 1."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """The same distance as a SQL expression (used by SQL statements of the library)."""
    return (
        f"2.0 * {radius_km} * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def in_study_box(lat="lat", lon="lon", box: dict | None = None) -> Column:
    """Inclusive box test; a null coordinate is outside."""
    b = box or STUDY_BOX
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull() & lon.isNotNull()
        & lat.between(b["lat_min"], b["lat_max"]) & lon.between(b["lon_min"], b["lon_max"])
    )


def block_id(lat="lat", lon="lon", grid: float = 0.02) -> Column:
    """Spatial cross-validation block: floor(lat/grid) and floor(lon/grid) joined by '_'."""
    return F.concat_ws("_", block_row(lat, grid).cast("string"), block_col(lon, grid).cast("string"))


def block_row(lat="lat", grid: float = 0.02) -> Column:
    return F.floor(_col(lat) / F.lit(grid)).cast("bigint")


def block_col(lon="lon", grid: float = 0.02) -> Column:
    return F.floor(_col(lon) / F.lit(grid)).cast("bigint")


def radius_degrees(radius_km: float, earth_radius_km: float) -> float:
    """Angular radius in degrees of a great-circle distance."""
    return math.degrees(radius_km / earth_radius_km)
