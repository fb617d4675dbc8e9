from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.comparing import collect_rows

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# These queries also run with automatic broadcast joins disabled, to cover the plans used on a large cluster,
# where neither side of a join is small enough to broadcast.
SHUFFLED_MODULES = ("planara.queries.joins", "planara.queries.reports")
SHUFFLED_QUERIES = {
    "choropleth_map",
    "choropleth_poster",
    "coverage_dissolve",
    "join_count_refresh",
    "landmark_density_clusters",
    "landmark_kind_model",
    "road_crossings",
    "shape_overlay_job",
    "shape_upsert",
    "stream_zone_transitions",
    "zone_adjacency",
    "zone_components",
}


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if marker := metafunc.definition.get_closest_marker("checks"):
        join_queries = [
            query
            for query in marker.args
            if query.__module__ in SHUFFLED_MODULES
            or query.__name__ in SHUFFLED_QUERIES
        ]
        runs = [(query, "broadcast") for query in marker.args] + [
            (query, "shuffled") for query in join_queries
        ]
        metafunc.parametrize("query, plan", runs)
    elif "rows" in metafunc.fixturenames:
        metafunc.parametrize("plan", ["broadcast"])


def _run(query: Callable, session: SparkSession, folder: str) -> tuple[str, pa.Table]:
    result_df = query(session, folder)
    return ", ".join(map(" ".join, result_df.dtypes)), result_df.toArrow()


@pytest.fixture(scope="package")
def results(request, spark, folder) -> Iterator[dict[tuple[Callable, str], Future]]:
    """Run the queries of all selected tests in the background while the tests compute their expected results."""
    sessions = {"broadcast": spark, "shuffled": spark.newSession()}
    sessions["shuffled"].conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "rows" in item.fixturenames
    )
    runs = dict.fromkeys(
        (params["query"], params["plan"]) for params in selected_params
    )
    with ThreadPoolExecutor(3) as pool:
        yield {
            (query, plan): pool.submit(_run, query, sessions[plan], folder)
            for query, plan in runs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(results, query, plan) -> list[tuple]:
    """Return the query's result rows on the standard tables, after validating its column names and types."""
    schema, table = results[query, plan].result()
    assert schema == EXPECTED_COLUMNS[query.__name__]
    return collect_rows(table)
