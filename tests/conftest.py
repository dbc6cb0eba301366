import os
from dataclasses import replace

import pytest

from rankcast.models.presets import BOOSTING_GRIDS, SINGLE_MODELS
from rankcast.session import session_builder
from tests import made_up
from tests.full_size import running_apart

# The JVM's optimising JIT compiler isn't worth its overhead for thousands of tiny jobs.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


def pytest_collection_modifyitems(items):
    """Run ``full_size`` tests last, giving their background jobs time to finish."""
    items.sort(key=lambda item: item.get_closest_marker("full_size") is not None)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("rankcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def unmerged_spark(spark):
    """Return a session without AQE partition coalescing, so tests can inspect row distribution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_feeds():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_feeds():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return made_up.write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def wait_for_full_size(request, tmp_path_factory):
    """Start the background jobs listed in the selected tests' ``full_size`` markers."""
    markers = [
        marker
        for item in request.session.items
        for marker in item.iter_markers("full_size")
    ]
    job_names = sorted({name for marker in markers for name in marker.args})
    if not job_names:
        yield None
        return
    with running_apart(
        job_names, _get_sample_data_dir("sf0.01"), tmp_path_factory.mktemp("full")
    ) as wait:
        yield wait


@pytest.fixture(scope="session")
def full_size(wait_for_full_size):
    return wait_for_full_size()


@pytest.fixture
def short_boosters(monkeypatch):
    """Reduce tree counts for tests of model persistence, reuse and reporting, not accuracy."""
    for name in BOOSTING_GRIDS:
        monkeypatch.setitem(SINGLE_MODELS, name, replace(SINGLE_MODELS[name], trees=4))
