"""Building blocks for the DuckDB statements that state, in plain SQL, what a
query returns. Tests run these over the same Parquet tables and compare."""

from __future__ import annotations


def hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Haversine distance in km (R = 6371) as SQL text."""
    return (
        f"(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)))))"
    )


def inside(px: str, py: str, r: str) -> str:
    """Strict even-odd point-in-ring test as SQL text (ring closed, 1-based lists)."""
    crossings = (
        f"list_sum(list_transform(range(1, len({r})), lambda i: CASE WHEN (({r}[i].lat > {py}) <> ({r}[i+1].lat > {py}))"
        f" AND ({px} < ({r}[i+1].lon - {r}[i].lon) * ({py} - {r}[i].lat) / ({r}[i+1].lat - {r}[i].lat) + {r}[i].lon)"
        f" THEN 1 ELSE 0 END))"
    )
    on_edge = (
        f"list_bool_or(list_transform(range(1, len({r})), lambda i:"
        f" (({r}[i+1].lon - {r}[i].lon) * ({py} - {r}[i].lat) - ({r}[i+1].lat - {r}[i].lat) * ({px} - {r}[i].lon) = 0)"
        f" AND {px} BETWEEN least({r}[i].lon, {r}[i+1].lon) AND greatest({r}[i].lon, {r}[i+1].lon)"
        f" AND {py} BETWEEN least({r}[i].lat, {r}[i+1].lat) AND greatest({r}[i].lat, {r}[i+1].lat)))"
    )
    return f"(({crossings}) % 2 = 1 AND NOT coalesce({on_edge}, false))"


ZONES_CTE = """zones_clean AS (
  SELECT zone_id, zone_name, upper(trim(zone_type)) AS zone_type,
         CASE WHEN zone_boundary[len(zone_boundary)] <> zone_boundary[1]
              THEN list_append(zone_boundary, zone_boundary[1]) ELSE zone_boundary END AS ring
  FROM fleet_traffic_zones
  WHERE zone_boundary IS NOT NULL AND len(list_distinct(zone_boundary)) >= 3
)"""

PINGS_CTE = """pings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY telemetry_id ORDER BY received_at) AS _copy
    FROM fleet_telemetry) WHERE _copy = 1
)"""

ORDERS_CTE = """orders_d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_ref) AS _copy
    FROM fleet_orders) WHERE _copy = 1
)"""
