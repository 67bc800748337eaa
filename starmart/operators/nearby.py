"""Exact nearest neighbours on a sphere.

Places are points in space, so neither the poles nor the 180th meridian are special. They are cut
into cubes, and a place is compared with those in its own and the adjacent cubes. If its k nearest
there are no farther than a cube is wide, nothing outside can be nearer, and the place is done. The
others try again with larger cubes. Crowded regions are done while cubes are small; the few places
that go on to large cubes have few neighbours nearby, so the work stays in proportion to the places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k
from starmart.session import stored

RADIUS_KM = 6371.0
# Cubes grow by this factor from round to round, up to one that holds the whole sphere.
GROWTH = 4.0
WHOLE = 2.0


def distance_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance between two places in degrees, the same in both directions."""
    lat, other = F.radians(latitude), F.radians(other_latitude)
    part = F.pow(F.sin(F.abs(lat - other) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(
        F.sin(F.abs(F.radians(longitude) - F.radians(other_longitude)) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def cubes(places: DataFrame, width: float, around: bool) -> DataFrame:
    """``places`` with the cube they lie in, or one row for each cube adjacent to it and itself."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = [F.floor(x / width) for x in
          (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    out = places
    for name, cell in zip("xyz", at):
        out = out.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)) if around else cell)
    return out


def nearest_places(places: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other owners of each owner (``places``: distinct ``owner, latitude,
    longitude`` in degrees; an owner may have several places, of which the closest counts).

    Returns ``owner, rank, other, distance_km``, ties in ascending order of ``other``.
    """
    owners = stored(places.select("owner", F.col("latitude") + 0.0, F.col("longitude") + 0.0).toDF(
        "owner", "latitude", "longitude").distinct(), "places")
    # Of the owners of one place, the first k + 1 are all that any list can need.
    shared = stored(top_k(owners, k + 1, [F.col("owner")], ["latitude", "longitude"]).groupBy(
        "latitude", "longitude").agg(F.collect_list("owner").alias("owners")), "shared-places")
    n = shared.count()
    width, waiting, found = (WHOLE / max(1.0, (n / (k + 1)) ** 0.5)), owners, []
    while True:
        width = min(width, WHOLE)
        near = cubes(shared, width, around=False).select(
            "x", "y", "z", "owners", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        met = cubes(waiting, width, around=True).join(near, ["x", "y", "z"]).select(
            "owner", "latitude", "longitude", F.explode("owners").alias("other"),
            distance_km("latitude", "longitude", "lat", "lon").alias("distance_km")).where(
                F.col("owner") != F.col("other"))
        place = ["owner", "latitude", "longitude"]
        closest = met.groupBy(*place, "other").agg(F.min("distance_km").alias("distance_km"))
        lists = stored(top_k(closest, k, [F.col("distance_km"), F.col("other")], place), "nearby")
        found.append(lists)
        if width >= WHOLE:
            break
        # Places not compared yet are farther than a cube's width even in a straight line.
        sure = lists.where((F.col("rank") == k) & (F.col("distance_km") < width * RADIUS_KM))
        waiting = stored(waiting.join(sure, place, "left_anti"), "waiting")
        if waiting.isEmpty():
            break
        width *= GROWTH
    per_owner = reduce(DataFrame.union, found).groupBy("owner", "other").agg(
        F.min("distance_km").alias("distance_km"))
    return top_k(per_owner, k, [F.col("distance_km"), F.col("other")], ["owner"]).select(
        "owner", "rank", "other", "distance_km")
