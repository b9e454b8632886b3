"""Check that every query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LOW_MEMORY_CONF, assert_matches_sql
from trailmesh.plans import all_queries, get_query_sql

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}

# Queries that switch plans when a join input or a group exceeds the configured size limits.
WITH_LARGE_DATA_PLANS = [
    "cell_speed_profile",
    "contact_spread",
    "densest_points",
    "distance_join",
    "frequent_routes",
    "moving_convoys",
    "nearest_poi",
    "neighbor_count",
    "poi_dwell_times",
    "popular_pois",
    "remove_gps_spikes",
    "resample_paths",
    "restaurants_near_trip_ends",
    "segment_endpoints",
    "similar_paths",
    "stream_circle_crossings",
    "trip_end_clusters",
    "trip_summary",
]
CASES = [
    *((name, "typical") for name in QUERIES),
    *((name, "awkward") for name in QUERIES),
    *((name, "awkward and cramped") for name in WITH_LARGE_DATA_PLANS),
]


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward_dir):
    """Yield a future per selected case. Cases run concurrently, as one small query leaves most cores idle."""

    def run_case(name, tables):
        session = spark.newSession()
        input_dir = data_dir if tables == "typical" else awkward_dir
        if "cramped" in tables:
            for key, value in LOW_MEMORY_CONF.items():
                session.conf.set(key, value)
        assert_matches_sql(
            QUERIES[name](session, input_dir), get_query_sql(QUERIES[name]), input_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case)
        for case in reversed(selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
