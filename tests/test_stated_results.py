"""Registered query tests, with reference SQL mappings and shared, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.registry import all_queries
from playmart.statements import statement_files
from tests.support import get_shared_data_dir, write_dataset

QUERIES = all_queries()

# Queries with one column whose exact values are unspecified.
# Maps each to (reference query for the other columns, unspecified column).
PARTIAL_REFERENCE_QUERIES = {
    "build_songplays": ("facts", "songplay_id"),
    "stream_songplays": ("facts", "songplay_id"),
    "songplays_plays_only": ("play_facts", "songplay_id"),
    "songplays_incremental": ("facts_by_batch", "songplay_id"),
    "write_sorted": ("sorted_table_bounds", "files"),
    "listener_segments": ("day_part_shares", "segment"),
    "approx_artist_listeners": ("exact_artist_audiences", "listeners"),
    "approx_active_users": ("exact_period_audiences", "listeners"),
    "predict_churn": ("churn_outcomes", "probability"),
    "predict_upgrade": ("upgrade_outcomes", "probability"),
}
REFERENCE_QUERIES = {
    name: (name, None) for name in QUERIES if name in statement_files()
} | PARTIAL_REFERENCE_QUERIES


@pytest.fixture(scope="module")
def folders(awkward, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {
        "shared": get_shared_data_dir("sf0.01"),
        "awkward": awkward,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query leaves cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_QUERIES]
)
def test_empty_input_returns_no_rows(results, name, dataset):
    assert results[name, dataset].result().num_rows == 0
