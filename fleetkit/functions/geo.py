"""Spatial column expressions: points, great-circle distance, polygon rings.

All of these are plain Catalyst expressions (codegen-friendly) except the
ring test, which folds over the ring with a higher-order function; callers
put a bounding-box filter in front of it so that it only sees candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Great-circle kilometres per degree of arc on the sphere above.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0
# Straight-line distance times this factor approximates the road distance.
ROAD_FACTOR = 1.35

# Service area of the fleet: longitude and latitude bounds (inclusive).
LAYER_MIN_LON, LAYER_MAX_LON = -88.50, -87.30
LAYER_MIN_LAT, LAYER_MAX_LAT = 41.60, 42.20


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def point(lon, lat) -> Column:
    """A point struct<lon double, lat double>."""
    return F.struct(_c(lon).cast("double").alias("lon"), _c(lat).cast("double").alias("lat"))


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (haversine formula)."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def road_km(lon1, lat1, lon2, lat2, factor: float = ROAD_FACTOR) -> Column:
    """Approximate road distance: great-circle distance times the road factor."""
    return F.lit(factor) * haversine_km(lon1, lat1, lon2, lat2)


def in_layer(lon, lat) -> Column:
    """True when the point has both coordinates and lies inside the service area."""
    lon, lat = _c(lon), _c(lat)
    return (
        lon.isNotNull() & lat.isNotNull()
        & lon.between(LAYER_MIN_LON, LAYER_MAX_LON)
        & lat.between(LAYER_MIN_LAT, LAYER_MAX_LAT)
    )


def close_ring(boundary) -> Column:
    """Append the first point when the ring is left open."""
    b = _c(boundary)
    return F.when(
        F.element_at(b, -1) != F.element_at(b, 1), F.concat(b, F.array(F.element_at(b, 1)))
    ).otherwise(b)


def usable_ring(boundary) -> Column:
    """A boundary is usable when present and made of at least three distinct points."""
    b = _c(boundary)
    return b.isNotNull() & (F.size(F.array_distinct(b)) >= 3)


def ring_bbox(ring) -> dict[str, Column]:
    r = _c(ring)
    lons = F.transform(r, lambda p: p["lon"])
    lats = F.transform(r, lambda p: p["lat"])
    return {
        "min_lon": F.array_min(lons),
        "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }


def strictly_inside(lon, lat, ring) -> Column:
    """Even-odd ray test on plane (lon, lat); points on an edge or vertex are outside.

    ``ring`` must be closed (first point repeated at the end).
    """
    px, py, r = _c(lon), _c(lat), _c(ring)

    def step(acc, i):
        p, q = F.get(r, i), F.get(r, i + 1)
        x1, y1, x2, y2 = p["lon"], p["lat"], q["lon"], q["lat"]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (cross == 0)
            & px.between(F.least(x1, x2), F.greatest(x1, x2))
            & py.between(F.least(y1, y2), F.greatest(y1, y2))
        )
        straddles = (y1 > py) != (y2 > py)
        crosses = F.when(straddles, px < (x2 - x1) * (py - y1) / (y2 - y1) + x1).otherwise(F.lit(False))
        return F.struct(
            (acc["odd"] != crosses).alias("odd"),
            (acc["edge"] | on_edge).alias("edge"),
        )

    init = F.struct(F.lit(False).alias("odd"), F.lit(False).alias("edge"))
    res = F.aggregate(F.sequence(F.lit(0), F.size(r) - 2), init, step)
    return res["odd"] & ~res["edge"]
