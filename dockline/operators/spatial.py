"""Service zones and the zone of each station.

Zones arrive as GeoJSON Polygon or MultiPolygon strings and are held as
``array<array<array<array<double>>>>``: polygons, rings (the first is the
outer boundary, later ones holes), ``[lng, lat]`` vertices.

Point in polygon uses the even-odd rule on planar (lng, lat) coordinates,
with no geometry library. Polygon rings become edges; each edge is copied
to every latitude band its span touches, so stations meet only edges of
their own band through an equi-join instead of a nested loop over all
pairs. A point with an odd number of edge crossings to its east inside a
polygon (holes included) lies inside it; a point exactly on an edge is
outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import station_endpoints

POLYGON_DDL = "array<array<array<double>>>"
MULTIPOLYGON_DDL = "array<array<array<array<double>>>>"
# Height in degrees of the latitude bands used to pair points with edges.
BAND_DEGREES = 0.01


def zone_boundaries(zones: DataFrame) -> DataFrame:
    """One row per zone: ``borough`` and its polygons as nested arrays."""
    kind = F.get_json_object("geometry", "$.type")
    coords = F.get_json_object("geometry", "$.coordinates")
    geom = F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON_DDL))).when(
        kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_DDL)
    )
    return zones.select(F.col("zone_name").alias("borough"), geom.alias("county_geom"))


def zone_edges(boundaries: DataFrame, band: float = BAND_DEGREES) -> DataFrame:
    """Every ring edge of every zone polygon, copied to each band it spans."""
    polys = boundaries.select("borough", F.posexplode("county_geom").alias("polygon", "rings"))
    rings = polys.select("borough", "polygon", F.explode("rings").alias("ring"))
    edges = rings.select(
        "borough",
        "polygon",
        F.explode(
            F.expr(
                "transform(sequence(0, size(ring) - 2), i -> named_struct("
                "'x1', ring[i][0], 'y1', ring[i][1], 'x2', ring[i + 1][0], 'y2', ring[i + 1][1]))"
            )
        ).alias("e"),
    ).select("borough", "polygon", "e.*")
    lo = F.least("y1", "y2")
    hi = F.greatest("y1", "y2")
    return edges.withColumn(
        "band",
        F.explode(F.sequence(F.floor(lo / F.lit(band)), F.floor(hi / F.lit(band)))),
    )


def locate_points(points: DataFrame, boundaries: DataFrame, band: float = BAND_DEGREES) -> DataFrame:
    """Add ``borough``: the zone containing each point's (lng, lat), or NULL.

    ``points`` needs ``lat`` and ``lng`` and one row per key in the other
    columns; every point keeps exactly one output row. Points meet the
    edges of their latitude band in a left join (the band and the edge's
    latitude span are the join condition), so points touching no edge stay,
    and the points are read once.
    """
    keys = [c for c in points.columns if c not in ("lat", "lng")]
    edges = zone_edges(boundaries, band).withColumnRenamed("band", "edge_band")
    px, py = F.col("lng"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    banded = points.withColumn("band", F.floor(py / F.lit(band)))
    touching = (
        (F.col("band") == F.col("edge_band")) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    pairs = banded.join(edges, touching, "left")
    crosses = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    on_edge = (
        ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
        & (px >= F.least(x1, x2))
        & (px <= F.greatest(x1, x2))
    )
    per_polygon = pairs.groupBy(*keys, "lat", "lng", "borough", "polygon").agg(
        F.count_if(crosses).alias("crossings"), F.max(on_edge).alias("on_edge")
    )
    inside = (F.col("crossings") % 2 == 1) & ~F.coalesce(F.col("on_edge"), F.lit(False))
    # Zones do not overlap, so a point lies in at most one; min() keeps the
    # result deterministic should two valid zones ever touch it.
    return per_polygon.groupBy(*keys, "lat", "lng").agg(
        F.min(F.when(inside, F.col("borough"))).alias("borough")
    ).select(*points.columns, "borough")


def station_points(enriched: DataFrame) -> DataFrame:
    """Per resolved station: the mean of its distinct (lat, lng) endpoint pairs."""
    ends = station_endpoints(enriched, "lat", "lng").filter(
        F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    distinct_pairs = ends.select("station_id", "lat", "lng").distinct()
    return distinct_pairs.groupBy("station_id").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def station_zone(enriched: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The service zone containing each station's representative point."""
    located = locate_points(station_points(enriched), boundaries)
    return located.select("station_id", "borough")
