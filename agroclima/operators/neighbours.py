"""Stations compared with those nearby, through a grid of cells around the earth.

Positions become points in space on a sphere, and space is cut into cubes as wide as the
radius in a straight line. Two stations within the radius then stand in the same or in
touching cubes, also across the date line and near the poles, where degrees mislead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclima.functions.numbers import is_present, present

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_RADIUS_KM = 50.0


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance on the sphere (haversine); 0 for equal positions, the same both ways."""
    north = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    east = F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2)
    h = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (east * east)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def neighbour_pairs(stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """Pairs of different stations at most ``radius_km`` apart, each pair both ways.

    ``stations`` needs ``station_id``, ``lat`` and ``lon`` in degrees. Returns
    ``station_id``, ``neighbour_id`` and ``distance_km``. Each station is compared with
    those of its own and the 26 cubes around it only. Stations without a position have no
    neighbours; of several positions under one id, the smallest counts.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    # The straight line through the earth that belongs to the radius, a hair longer, so that
    # rounding moves no pair out of touching cubes.
    width = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    placed = (
        stations.filter(is_present("lat") & is_present("lon"))
        .groupBy("station_id")
        .agg(F.min(F.struct("lat", "lon")).alias("at"))
        .select("station_id", "at.*")
        .withColumns(
            {
                "_x": F.floor(F.cos(lat) * F.cos(lon) / width),
                "_y": F.floor(F.cos(lat) * F.sin(lon) / width),
                "_z": F.floor(F.sin(lat) / width),
            }
        )
    )
    others = placed.withColumnsRenamed({"station_id": "neighbour_id", "lat": "_lat", "lon": "_lon"})
    around = placed
    for axis in ("_x", "_y", "_z"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return (
        around.join(others, ["_x", "_y", "_z"])
        .filter(F.col("station_id") != F.col("neighbour_id"))
        .withColumn("distance_km", great_circle_km("lat", "lon", "_lat", "_lon"))
        .filter(F.col("distance_km") <= radius_km)
        .select("station_id", "neighbour_id", "distance_km")
    )


def station_daily_means(readings: DataFrame, value: str = "temp") -> DataFrame:
    """Mean of ``value`` per station and day, NULL and NaN skipped; days without any are left out."""
    return (
        readings.groupBy("station_id", "yr", "mo", "da")
        .agg(F.avg(present(value)).alias(f"{value}_mean"))
        .filter(F.col(f"{value}_mean").isNotNull())
    )


def compare_with_neighbours(days: DataFrame, pairs: DataFrame, value: str = "temp_mean") -> DataFrame:
    """Each station-day's ``value`` beside the plain mean of its neighbours' that day.

    Every station-day is sent to the station's neighbours and to itself, and one aggregate
    per receiving station and day brings them together: partial sums are formed before the
    shuffle, so a crowded area costs no more than its stations. Adds ``neighbours`` (how many
    have a value that day), ``neighbour_mean`` and ``difference``, NULL without neighbours.
    """
    receivers = pairs.groupBy(F.col("neighbour_id").alias("_sender")).agg(F.collect_set("station_id").alias("_near"))
    sent = days.join(receivers, days["station_id"] == receivers["_sender"], "left").select(
        "yr",
        "mo",
        "da",
        value,
        F.col("station_id").alias("_from"),
        F.explode(F.concat(F.array("station_id"), F.coalesce("_near", F.array().cast("array<long>")))).alias("station_id"),
    )
    own = F.col("_from") == F.col("station_id")
    return (
        sent.groupBy("station_id", "yr", "mo", "da")
        .agg(
            F.max(F.when(own, F.col(value))).alias(value),
            F.count_if(~own).alias("neighbours"),
            F.avg(F.when(~own, F.col(value))).alias("neighbour_mean"),
        )
        .filter(F.col(value).isNotNull())
        .withColumn("difference", F.col(value) - F.col("neighbour_mean"))
    )
