"""As-of join: for each row, the latest of another table's states at that time.

Rows and states of one key are sorted together and a window carries the latest state
forward, so nothing is paired with more than one state, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, at: str, states: DataFrame, since: str, on: Sequence[str], strict: bool = False) -> DataFrame:
    """The rows with a struct ``latest``: of the ``states`` with the same ``on``, the last that began by ``at``.

    It is NULL when there is none. With ``strict``, a state that begins just then does not
    count yet. States that begin together are ordered by their other columns.
    """
    on = list(on)
    row, state = F.struct(*rows.columns), F.struct(since, *[c for c in states.columns if c != since])
    told = states.select(*on, F.col(since).alias("time"), F.lit(1 if strict else -1).alias("turn"), state.alias("state"))
    asked = rows.select(*on, F.col(at).alias("time"), F.lit(0).alias("turn"), row.alias("row"))
    # Nulls come first, so a state without a time would hold for every row.
    both = asked.unionByName(told.where("time IS NOT NULL"), allowMissingColumns=True)
    by_time = Window.partitionBy(*on).orderBy("time", "turn", "state").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("latest", F.last("state", ignorenulls=True).over(by_time))
    return found.where("row IS NOT NULL").select("row.*", "latest")
