import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gondola.cli import JOBS
from gondola.session import build_session
from gondola.sources.tables import SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import collect_rows
from tests.support.tables import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from both UTC and the retailers' local time, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Map each value of the ``dataset`` test parameter to its input directory."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": append_rows(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": append_rows(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
        ),
    }


@pytest.fixture(scope="module")
def job_runs(request, spark, data_dirs):
    """Start the module's (job, dataset) cases concurrently up front, since a single job leaves most cores idle."""
    parameters = [
        item.callspec.params
        for item in request.session.items
        if _uses_result_fixture(item, request.module)
    ]
    cases = dict.fromkeys((case["job"], case["dataset"]) for case in parameters)

    def run_job(job: str, dataset: str) -> list[dict]:
        return collect_rows(JOBS[job](spark, data_dirs[dataset]))

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _uses_result_fixture(item, module) -> bool:
    return item.module is module and "result" in item.fixturenames


@pytest.fixture
def result(job_runs, job, dataset) -> list[dict]:
    """Return the output rows of the test's ``job`` on its ``dataset``."""
    return job_runs[job, dataset].result()


@pytest.fixture
def data_dir(data_dirs, dataset) -> str:
    return data_dirs[dataset]
