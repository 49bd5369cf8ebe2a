"""Great-circle distances as Spark column expressions.

Both distances use the haversine formula on a sphere. They stay inside
whole-stage codegen and propagate NULL when any coordinate is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres, used for the id-merge distance test.
MERGE_RADIUS_M = 6_371_008.8
# Earth radius of 3961 miles expressed in kilometres (3961 * 1.60934), used
# for trip distances.
TRIP_RADIUS_KM = 6374.59574


def haversine(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float) -> Column:
    """Great-circle distance between two points given in decimal degrees.

    The haversine term is clamped to 1 so that rounding never makes ``asin``
    return NaN; NULL inputs stay NULL because ``when`` passes them through.
    """
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlng / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))
