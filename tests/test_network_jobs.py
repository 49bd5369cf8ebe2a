"""Jobs without a reference statement, checked against brute force.

Each runs on the full sf0.01 tables; the brute-force answer is computed in
the test from the collected, station-sized route table or from exact
aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockline.plans import queries
from dockline.plans.pipeline import pipeline


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def route_rows(spark, root):
    return [(r["start_station_id"], r["end_station_id"], r["trip_count"]) for r in queries.build_routes(spark, root).collect()]


def test_components_match_union_find(spark, root, route_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, e, n in route_rows:
        find(s), find(e)
        if s != e and n >= 1:
            a, c = find(s), find(e)
            if a != c:
                parent[max(a, c)] = min(a, c)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {node: (min(members), len(members)) for members in groups.values() for node in members}
    got = {r["station_id"]: (r["component_id"], r["component_size"]) for r in queries.station_network_components(spark, root).collect()}
    assert got == want


def test_steady_state_matches_dense_power_iteration(spark, root, route_rows):
    ids = sorted({s for s, _, _ in route_rows} | {e for _, e, _ in route_rows})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    p = np.zeros((n, n))
    for s, e, c in route_rows:
        p[ix[s], ix[e]] += c
    out = p.sum(axis=1)
    stuck = out == 0
    p[~stuck] /= out[~stuck, None]
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = 0.85 * (x @ p) + 0.85 * x[stuck].sum() / n + 0.15 / n
    departures_share = out / out.sum()
    got = {r["station_id"]: (r["steady_share"], r["drift_ratio"]) for r in queries.bike_drift_steady_state(spark, root).collect()}
    assert len(got) == n
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, abs_tol=1e-9)
    for sid, i in ix.items():
        share, drift = got[sid]
        assert share == pytest.approx(x[i], rel=1e-6, abs=1e-12)
        if out[i] == 0:
            assert drift is None
        else:
            assert drift == pytest.approx(x[i] / departures_share[i], rel=1e-6)


def test_heavy_hitters_meet_their_bounds(spark, root):
    facts = pipeline(spark, root).facts.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in facts.groupBy("start_station_id", "end_station_id").count().collect()}
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in queries.heavy_hitter_routes(spark, root).collect()}
    for route, count in exact.items():
        if count >= 0.001 * total:
            assert route in got
    for route, est in got.items():
        assert exact[route] >= 0.0005 * total
        assert abs(est - exact[route]) <= 0.0005 * total


def test_quantiles_within_rank_error(spark, root):
    facts = pipeline(spark, root).facts
    groups = {}
    for r in facts.select("user_type", "rideable_type", "trip_duration_minutes").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in queries.approx_duration_quantiles(spark, root).collect():
        values = sorted(groups[(r["user_type"], r["rideable_type"])])
        n = len(values)
        assert r["n_trips"] == n
        for f, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (col, r[col])
            target = math.ceil(f * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_routes_within_five_percent(spark, root):
    facts = pipeline(spark, root).facts.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in facts.groupBy("trip_date")
        .agg(F.count(F.lit(1)), F.count_distinct("start_station_id", "end_station_id"))
        .collect()
    }
    got = queries.approx_daily_distinct_routes(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, distinct = exact[r["trip_date"]]
        assert r["trips"] == trips
        assert abs(r["distinct_routes"] - distinct) <= 0.05 * distinct


def test_upsert_and_month_rebuild_equal_the_batch_ingest(spark, root):
    typed = pipeline(spark, root).typed
    batch = {tuple(r) for r in typed.collect()}
    assert {tuple(r) for r in queries.upsert_trip_records(spark, root).collect()} == batch
    again = {tuple(r) for r in queries.upsert_trip_records(spark, root).collect()}
    assert again == batch
    month = {tuple(r) for r in queries.rebuild_trip_month(spark, root).collect()}
    assert month == {t for t in batch if t[2].strftime("%Y-%m") == "2026-04"}
    assert {tuple(r) for r in pipeline(spark, root).typed.collect()} == batch


def test_capacity_history_rerun_changes_nothing(spark, root):
    first = {tuple(r) for r in queries.station_capacity_history(spark, root).collect()}
    second = {tuple(r) for r in queries.station_capacity_history(spark, root).collect()}
    assert first == second
