"""Expected daily orders and weight of every depot, to plan vehicles ahead.

A depot's demand follows the weekday. Its own past says how, but one depot has few orders on one weekday; all depots
together show the week's shape well, but not what is special about one. The forecast is the mean of both: the depot's
average on that weekday, and its weekly demand spread over the week as all depots' demand is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.plans.pools import assign_nearest_depot, build_order_pool, build_vehicle_pool
from fleetkit.session import computed, warehouse_dir
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite

HORIZON_DAYS = 28
PAST_WEEKS = 12   # older demand says little about the weeks to come
MEASURES = ["orders", "weight_kg"]


def depot_demand(tables: FleetTables) -> DataFrame:
    """(depot_id, day, orders, weight_kg) of the orders nearest to each depot; days without orders have no row."""
    pool = build_order_pool(tables.orders, tables.customers)
    assigned = assign_nearest_depot(pool, build_vehicle_pool(tables.vehicles, tables.depots), tables.depots)
    return assigned.groupBy("depot_id", F.col("delivery_date").alias("day")).agg(
        F.count("*").cast("double").alias("orders"), F.coalesce(F.sum("weight_kg").cast("double"), F.lit(0.0)).alias("weight_kg"))


def forecast_demand(demand: DataFrame, as_of: dt.date, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """Expected demand per depot and day from ``as_of`` on, from the demand of the ``past_weeks`` before it.

    A depot younger than that is averaged over the weeks since its first order."""
    start = F.lit(as_of).cast("date")
    past = demand.filter(F.col("day") < start)
    depots = past.groupBy("depot_id").agg(
        F.least(F.ceil(F.datediff(start, F.min("day")) / 7), F.lit(past_weeks)).alias("weeks"))
    recent = past.filter(F.col("day") >= F.date_sub(start, 7 * past_weeks)).join(depots, "depot_id")
    weekday = F.pmod(F.datediff("day", start), F.lit(7)).alias("weekday")
    own = recent.groupBy("depot_id", weekday).agg(*[F.sum(F.col(m) / F.col("weeks")).alias(m) for m in MEASURES])
    level = own.groupBy("depot_id").agg(*[F.sum(m).alias(f"{m}_week") for m in MEASURES])
    by_weekday = own.groupBy("weekday").agg(*[F.sum(m).alias(f"{m}_all") for m in MEASURES])
    whole = own.agg(*[F.sum(m).alias(f"{m}_whole") for m in MEASURES]).withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    shape = whole.join(by_weekday, "weekday", "left")

    days = depots.select("depot_id", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))).alias("ahead")).withColumn(
        "weekday", F.col("ahead") % 7)
    rows = days.join(own, ["depot_id", "weekday"], "left").join(level, "depot_id", "left").join(shape, "weekday", "left")

    def expected(m: str) -> F.Column:
        typical = F.col(f"{m}_week") * F.try_divide(f"{m}_all", f"{m}_whole")
        return ((F.coalesce(m, F.lit(0.0)) + F.coalesce(typical, F.lit(0.0))) / 2).alias(m)

    return rows.select("depot_id", F.date_add(start, F.col("ahead")).alias("forecast_date"), *map(expected, MEASURES))


def forecast_errors(forecast: DataFrame, demand: DataFrame, as_of: dt.date) -> DataFrame:
    """Root mean square error of the forecast, and of repeating each depot's last seven days, up to the last day with orders."""
    known = demand.agg(F.max("day").alias("last_day"))
    real = demand.select("depot_id", F.col("day").alias("forecast_date"), *[F.col(m).alias(f"{m}_real") for m in MEASURES])
    back = F.date_sub(F.lit(as_of).cast("date"), 7)
    last_week = demand.filter((F.col("day") >= back) & (F.col("day") < F.lit(as_of))).select(
        "depot_id", F.datediff("day", back).alias("weekday"), *[F.col(m).alias(f"{m}_last") for m in MEASURES])
    rows = forecast.join(F.broadcast(known), F.col("forecast_date") <= F.col("last_day")).withColumn(
        "weekday", F.datediff("forecast_date", F.lit(as_of)) % 7).join(
        real, ["depot_id", "forecast_date"], "left").join(last_week, ["depot_id", "weekday"], "left").fillna(0.0)

    def error(guess: str, m: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col(f"{m}_real"), 2)))

    return rows.agg(*[error(m, m).alias(f"{m}_error") for m in MEASURES],
                    *[error(f"{m}_last", m).alias(f"{m}_error_last_week") for m in MEASURES])


def depot_demand_forecast(spark: SparkSession, src: str, as_of: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Forecast four weeks from ``as_of`` and write the forecast's errors where the real demand is known.

    By default the four weeks end with the last delivery date, so that the whole forecast can be checked."""
    demand = computed(depot_demand(FleetTables(spark, src)))
    if as_of is None:
        last = demand.agg(F.max("day")).first()[0]
        as_of = last and last - dt.timedelta(days=HORIZON_DAYS - 1)
    forecast = computed(forecast_demand(demand, as_of))
    overwrite(forecast_errors(forecast, demand, as_of), os.path.join(out or warehouse_dir(spark), "demand_forecast_errors"))
    return forecast
