import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tillhouse.queries.registry import all_queries
from tillhouse.session import build_session

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone with daylight saving to verify that results don't depend on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory) -> dict[str, str]:
    """Data folders by name: those under TEST_DATA_DIR, and two that are made up for the tests."""
    synthetic_dir = tmp_path_factory.mktemp("data")
    made_up.write_edge_case_data(synthetic_dir / "awkward")
    made_up.write_empty_data(synthetic_dir / "empty")
    sample_dirs = {
        name: f"{os.environ['TEST_DATA_DIR']}/{name}"
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return sample_dirs | {
        name: str(synthetic_dir / name) for name in ("awkward", "empty")
    }


@pytest.fixture(scope="module")
def result_of(request, spark, data_sets):
    """Provide a function that takes a query name and a dataset name and returns the result as an Arrow table.

    Small queries leave most cores idle, so the queries for the module's selected tests (identified by their
    `query` and `data_set` parameters) are submitted up front and run concurrently.
    """
    queries, futures = all_queries(), {}

    def submit_query(query: str, data_set: str):
        if (query, data_set) not in futures:
            futures[query, data_set] = pool.submit(
                lambda: queries[query](spark, data_sets[data_set]).toArrow()
            )
        return futures[query, data_set]

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        for test in request.session.items:
            if test.module is request.module and {"query", "data_set"} <= set(
                test.fixturenames
            ):
                submit_query(
                    test.callspec.params["query"], test.callspec.params["data_set"]
                )
        yield lambda query, data_set: submit_query(query, data_set).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
