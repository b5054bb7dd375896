"""Cells on the map, and near places found through them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0


def cell_index(c: str) -> Column:
    """The number of the cell of 0.01 degree that a coordinate lies in."""
    # Floor of the stored decimal value times 100: go through DECIMAL so that
    # 40.81 lands in cell 4081 and not 4080 as binary floating point would give.
    return F.floor(F.col(c).cast("decimal(24,12)") * 100).cast("int")


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are there and not (0, 0), where failed geocoding puts crashes."""
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _axes() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def with_cubes(places: DataFrame, metres: float, reach: bool = False) -> DataFrame:
    """``places`` with the ``cube`` that each lies in, in space and not on the map, so that
    no border of the map and no latitude is special.

    With ``reach`` there is a row for every cube that holds places up to ``metres`` away.
    Cubes are twice as wide, so these are 8 at most, and between 3 and 4 on average."""
    width = 2 * metres
    # Some room for rounding; the distance itself decides.
    far = metres * (1 + 1e-6) + 0.001 if reach else 0.0
    out = places
    for i, axis in enumerate(_axes()):
        at = axis * EARTH_RADIUS
        ends = F.array(F.floor((at - far) / width), F.floor((at + far) / width))
        out = out.withColumn(f"cube{i}", F.explode(F.array_distinct(ends)))
    cube = F.struct("cube0", "cube1", "cube2").alias("cube")
    return out.select(*places.columns, cube)
