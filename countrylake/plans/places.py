"""Events on the map: the country a place text names, and what has happened around a site.

Nearness is an equality join.  Points on the earth are points in space, space is cut into cubes as wide as the distance
asked for, and whatever is near a site lies in its own cube or one of the 26 around it.  So the poles and the 180th
meridian are no borders, and no site meets events far away.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.functions.numbers import nan_to_null

EARTH_KM = 6371.0


def name_event_countries(events: DataFrame, codes: DataFrame, id_column: str = "event_code") -> DataFrame:
    """Add ``country_code``: the code of the longest part of ``place`` after a comma and a space that is a known name.

    ``codes`` is a code table as ``broadcast_codes`` builds it.  Rows must be unique in ``id_column``; a row without a
    known name gets NULL.
    """
    parts = F.split("place", ", ")
    ends = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda first: F.array_join(F.slice(parts, first, F.size(parts)), ", "))
    named = events.select(id_column, F.explode(F.when(F.size(parts) > 1, ends)).alias("_match_name")).join(codes, "_match_name")
    longest = named.groupBy(id_column).agg(F.max_by("_iso3", F.length("_match_name")).alias("country_code"))
    return events.join(longest, id_column, "left").select(*[events[c] for c in events.columns], "country_code")


def earthquake_country_summary(events: DataFrame) -> DataFrame:
    """Earthquakes per country code and year, with the greatest magnitude; missing magnitudes are no values."""
    return events.groupBy("country_code", F.year("datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("quakes"), F.max(nan_to_null("mag")).alias("strongest")
    )


def on_earth(df: DataFrame) -> DataFrame:
    """Rows with a latitude and a longitude that exist."""
    return df.where(F.abs("latitude").between(0, 90) & F.abs("longitude").between(0, 180))


def _cube(km: float) -> list[Column]:
    """The cube, as wide as the straight line between points ``km`` apart, in which a row's point lies."""
    width = 2 * math.sin(km / EARTH_KM / 2)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near(sites: DataFrame, events: DataFrame, km: float) -> DataFrame:
    """Pairs of a site and an event at most ``km`` apart on the sphere, with their distance ``km``.

    Both need ``latitude`` and ``longitude``, which the result has of the site.  The cubes are many times the rows that
    Spark expects from the size of the inputs, so they are merged and never broadcast.
    """
    axes = ["_x", "_y", "_z"]
    around = sites
    for axis, place in zip(axes, _cube(km), strict=True):
        around = around.withColumn(axis, F.explode(F.sequence(place - 1, place + 1)))
    cubes = events.select("*", *[c.alias(a) for a, c in zip(axes, _cube(km), strict=True)])
    cubes = cubes.withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    a, b = F.radians("latitude"), F.radians("_lat")
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(F.col("_lon") - F.col("longitude")) / 2) ** 2
    pairs = around.join(cubes.hint("merge"), axes).withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
    return pairs.where(F.col("km") <= km).drop(*axes, "_lat", "_lon")


def site_exposure(sites: DataFrame, quakes: DataFrame, incidents: DataFrame, quake_km: float = 100, attack_km: float = 25) -> DataFrame:
    """Earthquakes and attacks around each different site: their numbers, the strongest and the nearest earthquake.

    ``quakes`` holds one row per event, ``incidents`` rows of ``eventid``; an incident reported at several places counts
    once for a site that any of them is near to.  Events at one place are counted before they meet the sites.
    """
    sites = on_earth(sites.select("latitude", "longitude")).distinct()
    shocks = on_earth(quakes).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.max(nan_to_null("mag")).alias("mag"))
    by_site = near(sites, shocks, quake_km).groupBy("latitude", "longitude").agg(
        F.sum("n").alias("quakes"), F.max("mag").alias("strongest"), F.min("km").alias("nearest_km")
    )
    reported = on_earth(incidents.select("eventid", "latitude", "longitude")).distinct()
    spread = reported.groupBy("eventid").agg(F.sort_array(F.collect_set(F.struct("latitude", "longitude"))).alias("places"))
    alike = spread.groupBy("places").agg(F.count(F.lit(1)).alias("n")).select("places", "n", F.inline("places"))
    once = near(sites, alike, attack_km).groupBy("latitude", "longitude", "places").agg(F.first("n").alias("n"))
    attacks = once.groupBy("latitude", "longitude").agg(F.sum("n").alias("attacks"))
    return sites.join(by_site, ["latitude", "longitude"], "left").join(attacks, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", F.coalesce("quakes", F.lit(0)).alias("quakes"), "strongest", "nearest_km",
        F.coalesce("attacks", F.lit(0)).alias("attacks"),
    )
