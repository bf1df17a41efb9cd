"""Nearest places that share a group, by great-circle distance.

Places lie on a sphere in space, cut into cubes.  A place meets only those in its own and the
neighbouring cubes, which hold everything nearer than one cube side; there is no seam at the poles or the date line.
Places whose k-th neighbour lies within that reach are finished; the others go on with cubes of four times
the side, until one cube holds the globe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.sinks.intermediate import stored

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two positions in degrees, on a sphere of 6371 km."""
    north, east = F.radians(F.col(lat_b) - F.col(lat_a)), F.radians(F.col(lon_b) - F.col(lon_a))
    half = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_in_groups(places: DataFrame, groups: DataFrame, k: int, first_side_km: float = 4.0) -> DataFrame:
    """The ``k`` nearest other places that share a group with each place, fewer if fewer exist.

    ``places`` has distinct ids (id, latitude, longitude), ``groups`` distinct pairs (id, group).
    Returns ``id, rank, other, km``: ``km`` is rounded to metres, ties go to the smaller id.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    placed = stored(placed.join(groups, "id"), "grouped-places")
    waiting, side, found = placed, first_side_km, []
    while True:
        cells = {c: F.floor(F.col(c) * (EARTH_KM / side)) for c in _AXES}
        asking = waiting.withColumns(cells)
        for c in _AXES:
            asking = asking.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
        others = placed.withColumns(cells).withColumnsRenamed({"id": "other", "latitude": "lat", "longitude": "lon"})
        met = asking.join(others, ["group", *_AXES]).where("id != other")
        met = met.select("id", "group", "other", F.round(distance_km("latitude", "longitude", "lat", "lon"), 3).alias("km"))
        order = [F.col("km"), F.col("other")]
        best = top_k_per_group(met, ["id", "group"], order, k).select("id", "other", "km").distinct()
        best = top_k_per_group(best, ["id"], order, k).select("id", "rank", "other", "km")
        last = side > 2 * EARTH_KM
        if last:
            found.append(best)
            break
        best = stored(best, "nearest-places")
        done = best.where((F.col("rank") == k) & (F.col("km") + 0.001 < side)).select("id")
        found.append(best.join(done, "id", "left_semi"))
        waiting = stored(waiting.join(done, "id", "left_anti"), "waiting-places")
        if waiting.isEmpty():
            break
        side *= 4
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
