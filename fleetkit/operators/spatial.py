"""Spatial joins as equi-joins on grid cells followed by an exact refine.

A theta join on distance or containment would plan as a nested-loop join;
mapping both sides to grid cells turns it into a hash/sort-merge join that
Spark partitions by cell, after which the exact predicate removes false
candidates. Only the side whose extent matters (circles, polygons) is
exploded into several cells; the other side gets exactly one cell per row.

* ``within_distance_join`` — all pairs closer than a radius (exact).
* ``k_nearest`` — k nearest sites per point (exact), by boxes of neighbouring
  sites within larger boxes.
* ``points_in_polygons`` — point-in-polygon join (strict interior).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkit.functions.geo import EARTH_RADIUS_KM, haversine_km, strictly_inside
from fleetkit.operators.sequence import row_number_bucketed
from fleetkit.session import computed

_EPS_DEG = 1e-9
_EPS_CHORD = 1e-9           # on a unit sphere, 6 mm on the ground: rounding never drops a site
BOX_SITES = 16              # sites in a box of the k-nearest search, and boxes in a larger box
BROADCAST_BOXES = 250_000   # more boxes than this are joined by a shuffle


def _cell(v, size: float):
    return F.floor(F.col(v) / F.lit(size)).cast("long")


def circle_cells(lon: str, lat: str, radius_km: float, cell_deg: float):
    """Columns (cx, cy) exploding a circle of ``radius_km`` around (lon, lat)
    into every grid cell it touches. Returns two array columns."""
    ang = radius_km / EARTH_RADIUS_KM  # angular radius, radians
    dlat = math.degrees(ang) + _EPS_DEG
    lat_c, lon_c = F.col(lat), F.col(lon)
    # Longitude half-width of a spherical cap; the whole circle of longitudes near a pole.
    near_pole = F.abs(lat_c) + F.lit(dlat) >= F.lit(90.0)
    dlon = F.when(near_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(lat_c))))) + F.lit(_EPS_DEG)
    )
    xs = F.sequence(F.floor((lon_c - dlon) / cell_deg).cast("long"), F.floor((lon_c + dlon) / cell_deg).cast("long"))
    ys = F.sequence(F.floor((lat_c - F.lit(dlat)) / cell_deg).cast("long"),
                    F.floor((lat_c + F.lit(dlat)) / cell_deg).cast("long"))
    return xs, ys


def within_distance_join(
    probe: DataFrame,
    build: DataFrame,
    radius_km: float,
    probe_lon: str = "lon",
    probe_lat: str = "lat",
    build_lon: str = "b_lon",
    build_lat: str = "b_lat",
    distance_col: str = "distance_km",
    cell_deg: float | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Pairs of ``probe`` × ``build`` rows whose points are within ``radius_km`` and whose ``on`` columns are equal.

    Rows with a null coordinate take part in no pair. ``build`` should be the
    side with fewer rows; it is exploded into the cells its circle covers.
    Other column names of the two sides must not clash.
    """
    size = cell_deg or max(math.degrees(radius_km / EARTH_RADIUS_KM), 1e-6)
    xs, ys = circle_cells(build_lon, build_lat, radius_km, size)
    b = (
        build.filter(F.col(build_lon).isNotNull() & F.col(build_lat).isNotNull())
        .withColumn("_cx", F.explode(xs))
        .withColumn("_cy", F.explode(ys))
    )
    p = (
        probe.filter(F.col(probe_lon).isNotNull() & F.col(probe_lat).isNotNull())
        .withColumn("_cx", _cell(probe_lon, size))
        .withColumn("_cy", _cell(probe_lat, size))
    )
    d = haversine_km(probe_lon, probe_lat, build_lon, build_lat)
    return (
        p.join(b, ["_cx", "_cy", *on])
        .withColumn(distance_col, d)
        .filter(F.col(distance_col) <= F.lit(radius_km))
        .drop("_cx", "_cy")
    )


def clear_km(lon: str, lat: str, cell_deg: float):
    """Everything outside the 3x3 cells around a point is at least this far from it, for square cells of ``cell_deg``
    degrees. 0, so no promise, near a pole and near 180 degrees."""
    lat_max = F.abs(F.col(lat)) + F.lit(cell_deg)
    by_lon = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.cos(F.radians(lat_max)) * F.lit(math.sin(math.radians(cell_deg) / 2)))
    edge = (lat_max >= 90.0) | (F.abs(F.col(lon)) + F.lit(2 * cell_deg) >= 180.0)
    return F.when(edge, F.lit(0.0)).otherwise(F.least(F.lit(EARTH_RADIUS_KM * math.radians(cell_deg)), by_lon))


def _position(lon: str, lat: str, unknown: float):
    """The point as x, y, z on a unit sphere: straight-line distances there order points as great-circle distances do.
    ``unknown`` stands for coordinates that are not numbers."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.nanvl(v, F.lit(unknown)) for v in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _spread_bits(v):
    """The lower 32 bits of ``v`` with a zero bit before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def _along_curve(sites: DataFrame, site_key: str, lon: str, lat: str) -> DataFrame:
    """``sites`` numbered from 0 in ``_pos`` along a Z-order curve, so that consecutive sites lie close together."""
    x, y = (F.floor((F.nanvl(F.col(c), F.lit(0.0)) + 360.0) * F.lit(2.0 ** 20)).cast("long") for c in (lon, lat))
    coded = sites.withColumn("_z", _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1)))
    parts = computed(coded.repartitionByRange("_z", site_key).withColumn("_part", F.spark_partition_id()))
    return row_number_bucketed(parts, [], ["_z", site_key], F.col("_part"), out="_pos").withColumn("_pos", F.col("_pos") - 1)


def k_nearest(
    points: DataFrame,
    point_key: list[str],
    sites: DataFrame,
    site_key: str,
    k: int = 1,
    lon: str = "lon",
    lat: str = "lat",
    site_lon: str = "s_lon",
    site_lat: str = "s_lat",
) -> DataFrame:
    """Exact k nearest sites per point, ranked 1..k by (distance, site key).

    Returns point_key + [rank, site_key, distance_km] for every point with
    both coordinates. Neighbouring sites are put into boxes of ``BOX_SITES``,
    neighbouring boxes into larger ones, and so on. Each point goes from the
    largest boxes down to the sites. On the way it leaves every box whose
    nearest corner is farther than the farthest corner of a box that holds k
    sites. So a point meets a few sites for each level of boxes, however
    many there are, how densely they lie, and how far away it is itself.
    """
    pts = points.select(*point_key, lon, lat).filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    # Of sites at the same place, only the k first keys can be among the k nearest.
    place = Window.partitionBy(site_lon, site_lat).orderBy(site_key)
    sts = (
        sites.select(site_key, site_lon, site_lat).filter(F.col(site_lon).isNotNull() & F.col(site_lat).isNotNull())
        .withColumn("_same", F.row_number().over(place)).filter(F.col("_same") <= k).drop("_same")
    )
    sts = computed(_along_curve(sts, site_key, site_lon, site_lat))
    n_sites = sts.count()
    need = min(k, n_sites)

    # Boxes of each level from the sites (boxes of one) upwards, with the larger box that each is in.
    axes = ("x", "y", "z")
    at = dict(zip(axes, _position(site_lon, site_lat, unknown=3.0)))   # outside the sphere: farther than any real site
    boxes = sts.select(F.col("_pos").alias("_id"), F.lit(1).cast("long").alias("_n"),
                       *[at[a].alias(f"_{a}{end}") for a in axes for end in (1, 2)])
    levels, size = [], n_sites
    while size > BOX_SITES:
        boxes = boxes.withColumn("_in", F.floor(F.col("_id") / BOX_SITES))
        levels.append((boxes, size))
        size = -(-size // BOX_SITES)
        boxes = boxes.groupBy(F.col("_in").alias("_id")).agg(
            F.sum("_n").alias("_n"), *[f(f"_{a}{end}").alias(f"_{a}{end}") for a in axes for end, f in ((1, F.min), (2, F.max))])
    levels.append((boxes.withColumn("_in", F.col("_id").cast("long")), size))   # the largest: every point starts from them all

    def joined(left: DataFrame, right: DataFrame, rows: int, on: str) -> DataFrame:
        return left.join(F.broadcast(right) if rows <= BROADCAST_BOXES else right, on)

    # The search costs time, not bytes: a fixed number of parts, which adaptive execution does not merge.
    spark = points.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    here = dict(zip(axes, _position(lon, lat, unknown=0.0)))   # the centre: equally far from all sites
    found = pts.repartition(parts, *point_key).select(
        "*", *[here[a].alias(f"_{a}") for a in axes], F.lit(float("inf")).alias("_reach"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long"))).alias("_in"))
    low, high = F.lit(0.0), F.lit(0.0)
    for a in axes:
        before, after = F.col(f"_{a}1") - F.col(f"_{a}"), F.col(f"_{a}") - F.col(f"_{a}2")
        low += F.pow(F.greatest(before, after, F.lit(0.0)), 2)
        high += F.pow(F.greatest(-before, -after), 2)
    everywhere = Window.partitionBy(*point_key)
    for boxes, rows in reversed(levels):
        found = (
            joined(found, boxes, rows, "_in")
            .withColumn("_low", F.sqrt(low)).filter(F.col("_low") <= F.col("_reach") + _EPS_CHORD)
            .withColumn("_reach", F.least("_reach", F.min(F.when(F.col("_n") >= need, F.sqrt(high))).over(everywhere)))
            .filter(F.col("_low") <= F.col("_reach") + _EPS_CHORD)
            .select(*point_key, lon, lat, *[f"_{a}" for a in axes], F.col("_id").alias("_in"), "_reach")
        )
    nearest = Window.partitionBy(*point_key).orderBy("distance_km", site_key)
    return (
        joined(found, sts.select(F.col("_pos").cast("long").alias("_in"), site_key, site_lon, site_lat), n_sites, "_in")
        .withColumn("distance_km", haversine_km(lon, lat, site_lon, site_lat))
        .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select(*point_key, "rank", site_key, "distance_km")
    )


def polygon_cells(polygons: DataFrame, cell_deg: float) -> DataFrame:
    """Explode polygons (with min/max lon/lat columns) into the grid cells of their bounding box."""
    return polygons.withColumn(
        "_cx", F.explode(F.sequence(_cell("min_lon", cell_deg), _cell("max_lon", cell_deg)))
    ).withColumn("_cy", F.explode(F.sequence(_cell("min_lat", cell_deg), _cell("max_lat", cell_deg))))


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    ring: str = "ring",
    cell_deg: float = 0.05,
) -> DataFrame:
    """Pairs (point row, polygon row) with the point strictly inside the ring.

    ``polygons`` carries a closed ``ring`` and its bounding box (min_lon,
    max_lon, min_lat, max_lat). Points are matched to polygons by grid cell,
    then by bounding box (plain expressions), and only then by the ring test.
    """
    p = (
        points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .withColumn("_cx", _cell(lon, cell_deg))
        .withColumn("_cy", _cell(lat, cell_deg))
    )
    g = polygon_cells(polygons, cell_deg)
    return (
        p.join(g, ["_cx", "_cy"])
        .filter(
            F.col(lon).between(F.col("min_lon"), F.col("max_lon"))
            & F.col(lat).between(F.col("min_lat"), F.col("max_lat"))
        )
        .filter(strictly_inside(lon, lat, ring))
        .drop("_cx", "_cy")
    )
