"""Shared fixtures: Spark sessions, export directories, and a job runner that caches each result."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fetemart.cli import Job
from fetemart.session import start_session
from tests.awkward_sheets import generate_edge_case_rows
from tests.support import connect_duckdb, query_duckdb, write_exports

# On datasets this small, the JVM's optimising compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    log_path = tmp_path_factory.mktemp("logs") / "derby.log"
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={log_path} {FAST_JIT_OPTIONS}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_table_spark(spark) -> SparkSession:
    """A session with automatic broadcast joins and ANSI mode disabled, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{data_dir}/sf0.01",
        "large": f"{data_dir}/sf0.1",
        "awkward": write_exports(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
        ),
        "empty": write_exports(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def start_job(
    spark, large_table_spark, exports
) -> Iterator[Callable[[Job, str], Future]]:
    """Submit a job on a named dataset. Small jobs spend most of their time in query planning, so several run concurrently."""
    futures = {}
    pool = ThreadPoolExecutor(6)

    def submit_job(job: Job, dataset: str) -> Future:
        session = large_table_spark if dataset == "awkward" else spark
        if (job, dataset) not in futures:
            futures[job, dataset] = pool.submit(
                lambda: job(session, exports[dataset]).toArrow()
            )
        return futures[job, dataset]

    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result(start_job) -> Callable[..., pa.Table]:
    return lambda job, dataset="sample": start_job(job, dataset).result()


@pytest.fixture(scope="session")
def expected(exports) -> Callable[..., pd.DataFrame]:
    return lambda sql, dataset="sample": query_duckdb(
        connect_duckdb(exports[dataset]), sql
    ).to_pandas()
