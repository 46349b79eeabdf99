import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from itertools import count
from pathlib import Path

import pytest

from hopledger import build_session
from hopledger.jobs import JOBS
from hopledger.session import BLOCK_ROWS_SETTING
from tests.support.datasets import write_dataset
from tests.support.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start Spark outside the repository so that workers cannot import the package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_blocks(spark):
    """Return a session that splits even tiny sequences into blocks and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "40")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kamchatka")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path):
    """Return a factory that writes the given rows as a new dataset; omitted tables are empty."""
    counter = count()
    return lambda **tables: write_dataset(tmp_path / f"data{next(counter)}", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "job_result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def background_jobs(request):
    """Run the `job_result` jobs concurrently while the other tests run first, since small jobs are mostly idle."""

    def run_job(job, session, data_dir):
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(3) as pool:
        futures = {}
        for item in request.session.items:
            if "job_result" in item.fixturenames:
                job_name, data_fixture = (
                    item.callspec.params["name"],
                    item.callspec.params["data"],
                )
                session = request.getfixturevalue(
                    "small_blocks" if data_fixture == "odd_data" else "spark"
                )
                futures[item] = pool.submit(
                    run_job,
                    JOBS[job_name],
                    session,
                    request.getfixturevalue(data_fixture),
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(request, background_jobs):
    """Return the result of job `name` on dataset `data` as an Arrow table; both are test parameters."""
    return background_jobs[request.node].result()
