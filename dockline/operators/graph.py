"""Graph jobs over the route table: connected networks and bike drift.

Both are iterative and distributed: every round is a join of the edge list
with the current per-station values followed by a grouped aggregate, and the
lineage is cut by a reliable checkpoint (the session's checkpoint folder) so
the plan stays the same size however many rounds run. Only a convergence
count or difference is read back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.operators.components import connected_components

# Probability that a bike follows the route mix rather than jumping.
DAMPING = 0.85
# Convergence threshold on the L1 change of the stationary distribution
# between rounds; the remaining error is at most DAMPING / (1 - DAMPING)
# times this change.
DRIFT_TOLERANCE = 1e-11
# Largest number of power-iteration rounds, and rounds between checks.
MAX_DRIFT_ROUNDS = 400
DRIFT_CHECK_EVERY = 10
# Id of the virtual hub node; the NUL character never occurs in station ids.
HUB_ID = "\u0000hub"


def route_nodes(routes: DataFrame) -> DataFrame:
    """Every station id at either end of a route."""
    ends = routes.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    return ends.filter(F.col("station_id").isNotNull()).distinct()


def station_network_components(routes: DataFrame) -> DataFrame:
    """Connected networks of stations joined by ridden routes (undirected)."""
    ridden = routes.filter(F.col("trip_count") >= 1)
    found = connected_components(ridden, "start_station_id", "end_station_id").withColumnRenamed("node", "station_id")
    labels = route_nodes(routes).join(found, "station_id", "left").select(
        "station_id", F.coalesce("component", "station_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("station_id", "component_id", "component_size")


def bike_drift_steady_state(
    routes: DataFrame,
    damping: float = DAMPING,
    tolerance: float = DRIFT_TOLERANCE,
    max_rounds: int = MAX_DRIFT_ROUNDS,
) -> DataFrame:
    """Stationary share of bikes per station under the observed route mix.

    A bike at station i moves to j with probability trips(i, j) / trips out
    of i; a station with no outgoing route sends it to a uniform station;
    with probability ``1 - damping`` it jumps to a uniform station instead.
    ``drift_ratio`` compares the steady share with the station's share of
    all route departures (NULL without departures).

    The uniform jumps go through one extra *hub* node: every station sends
    its jump mass (and, when it has no route out, its whole followed mass)
    to the hub, and the hub spreads all it holds equally over the stations.
    This walk conserves mass with purely local steps, so a round is one join
    of the edge list with the share vector and one grouped sum, with no
    global total per round. The edge list is hash-partitioned by source once,
    so each round shuffles only the station-sized share vector. Its stationary distribution, restricted to the
    stations and renormalized, is exactly the damped chain's.
    """
    nodes = route_nodes(routes).checkpoint()
    n = nodes.agg(F.count(F.lit(1)).cast("double")).scalar()
    out_total = routes.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.sum("trip_count").alias("out_trips")
    )
    hub = F.lit(HUB_ID)
    followed = routes.join(out_total.withColumnRenamed("station_id", "start_station_id"), "start_station_id").select(
        F.col("start_station_id").alias("src"),
        F.col("end_station_id").alias("dst"),
        (F.lit(damping) * F.col("trip_count") / F.col("out_trips")).alias("w"),
    )
    stuck = nodes.join(out_total, "station_id", "left_anti").select(
        F.col("station_id").alias("src"), hub.alias("dst"), F.lit(damping).alias("w")
    )
    jumps = nodes.select(F.col("station_id").alias("src"), hub.alias("dst"), F.lit(1.0 - damping).alias("w"))
    spread = nodes.select(hub.alias("src"), F.col("station_id").alias("dst"), (F.lit(1.0) / n).alias("w"))
    edges = (
        followed.unionByName(stuck).unionByName(jumps).unionByName(spread)
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
        .repartition("src")
        .checkpoint()
    )

    def step(mass: DataFrame) -> DataFrame:
        vec = mass.select(F.col("node").alias("src"), "mass")
        return edges.join(vec, "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("mass") * F.col("w")).alias("mass")
        )

    mass = nodes.select(F.col("station_id").alias("node"), (F.lit(1.0) / n).alias("mass")).checkpoint()
    for round_no in range(1, max_rounds + 1):
        nxt = step(mass)
        if round_no % DRIFT_CHECK_EVERY == 0:
            nxt = nxt.checkpoint()
            change = _share_change(nxt, mass)
            mass = nxt
            if change < tolerance:
                break
        else:
            mass = nxt
    else:
        raise RuntimeError(f"bike shares still change after {max_rounds} rounds")
    real = mass.filter(F.col("node") != hub)
    total_mass = real.agg(F.sum("mass")).scalar()
    total_out = out_total.agg(F.sum("out_trips").cast("double")).scalar()
    shares = nodes.join(real.withColumnRenamed("node", "station_id"), "station_id", "left").select(
        "station_id", (F.coalesce("mass", F.lit(0.0)) / total_mass).alias("steady_share")
    )
    return shares.join(out_total, "station_id", "left").select(
        "station_id",
        "steady_share",
        F.try_divide(F.col("steady_share"), F.col("out_trips") / total_out).alias("drift_ratio"),
    )


def _share_change(new: DataFrame, old: DataFrame) -> float:
    """L1 distance between two mass vectors of the walk (hub included).

    The walk conserves total mass, so this bounds the change of the
    renormalized station shares as well.
    """
    paired = new.withColumnRenamed("mass", "a").join(old.withColumnRenamed("mass", "b"), "node", "full")
    diff = paired.agg(F.sum(F.abs(F.coalesce("a", F.lit(0.0)) - F.coalesce("b", F.lit(0.0))))).first()[0]
    return float(diff or 0.0)
