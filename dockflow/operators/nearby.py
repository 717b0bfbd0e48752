"""Places on the globe: positions from text, distances, and pairs within a radius.

Pairs meet on equal cells of a grid laid through the globe, not on its surface, so neither
the poles nor the date line are special.  A straight line is never longer than the way
along the surface, so all places within a radius lie in the cells that the radius touches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Searches start with this radius and widen it by this factor until it reaches around the globe.
FIRST_RADIUS, WIDER = 1_000, 4
WHOLE_GLOBE = math.pi * EARTH_METRES + 1


def degrees(text: str, most: int) -> Column:
    """A plain decimal number of at most ``most`` in size; anything else is null."""
    number = F.when(F.col(text).rlike(PLAIN_NUMBER), F.col(text).try_cast("double"))
    return F.when(F.abs(number) <= most, number)


def latest_positions(readings: DataFrame) -> DataFrame:
    """Each station's latest usable position, ``lat`` and ``lng``, and its latest poll, ``last_seen``.

    Two zeros are no position.  Stations that never had one are left out.
    """
    lat, lng = F.col("lat"), F.col("lng")
    usable = lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))
    return (readings.select("stt_id", "crt_dttm", degrees("stt_lttd", 90).alias("lat"), degrees("stt_lgtd", 180).alias("lng"))
            .groupBy("stt_id").agg(F.max(F.when(usable, F.struct("crt_dttm", "lat", "lng"))).alias("p"), F.max("crt_dttm").alias("last_seen"))
            .where("p is not null").select("stt_id", "p.lat", "p.lng", "last_seen"))


def metres_between(lat: Column, lng: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = F.pow(F.sin(F.radians(lat2 - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng) / 2), 2)
    return F.round(2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def pairs_within(places: DataFrame, others: DataFrame, metres: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Pairs less than ``metres`` apart, with ``distance_m``; both sides have ``lat`` and ``lng``, which the pairs lack.

    Pairs agree in the ``on`` columns.  All other columns must have different names.  A cell is
    two radii wide, so a place looks into at most eight of them.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"_x": F.cos(lat) * F.cos(lng), "_y": F.cos(lat) * F.sin(lng), "_z": F.sin(lat)}
    for name, at in axes.items():
        cell = lambda shift, at=at: F.floor((at * EARTH_METRES + shift) / (2 * metres))
        places = places.withColumn(name, F.explode(F.sequence(cell(-metres), cell(metres))))
        others = others.withColumn(name, cell(0))
    others = others.withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    return (places.join(others, [*on, *axes])
            .withColumn("distance_m", metres_between(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")))
            .where(F.col("distance_m") < metres).drop(*axes, "lat", "lng", "_lat", "_lng"))
