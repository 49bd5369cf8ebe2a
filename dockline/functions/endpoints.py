"""Stack the two endpoints of each trip into one row per endpoint.

Start and end are read in a single scan with ``inline(array(struct, struct))``
instead of two scans and a union, so every endpoint job costs one pass over
the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_endpoints(trips: DataFrame, fields: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per trip endpoint.

    ``fields`` maps an output name to the pair (start expression, end
    expression). A ``side`` column says which end a row came from.
    """
    start = F.struct(F.lit("start").alias("side"), *[s.alias(n) for n, (s, _) in fields.items()])
    end = F.struct(F.lit("end").alias("side"), *[e.alias(n) for n, (_, e) in fields.items()])
    return trips.select(F.inline(F.array(start, end)))


def station_endpoints(trips: DataFrame, *extra: str) -> DataFrame:
    """Endpoints carrying ``station_id`` plus optional per-end fields.

    Each name in ``extra`` is read from ``start_<name>`` and ``end_<name>``,
    or from a column shared by both ends when no prefixed column exists.
    """
    cols = set(trips.columns)

    def pair(name: str) -> tuple[Column, Column]:
        if f"start_{name}" in cols:
            return F.col(f"start_{name}"), F.col(f"end_{name}")
        return F.col(name), F.col(name)

    fields = {"station_id": (F.col("start_station_id"), F.col("end_station_id"))}
    for name in extra:
        fields[name] = pair(name)
    return stack_endpoints(trips, fields)
