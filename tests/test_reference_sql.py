"""Every job's Spark result equals its reference SQL over the same tables."""

from __future__ import annotations

import pytest

from dockline.plans import queries
from dockline.plans.reference_sql import STATEMENTS
from tests.compare import assert_same_rows, duckdb_over

# Jobs whose result is compared in order, not only as a multiset.
ORDERED = {"build_daily_trips"}
# Jobs run outside the library entry points (streams need landing files).
ELSEWHERE = {"stream_trip_records", "stream_daily_trip_counts", "stream_station_daily_flow", "stream_station_daily_swing"}
JOBS = sorted(name for name in STATEMENTS if name not in ELSEWHERE)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, folder, con, job):
    result = getattr(queries, job)(spark, folder)
    assert_same_rows(result, con, STATEMENTS[job], ordered=job in ORDERED)
