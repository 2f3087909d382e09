"""Run every job on sample, edge-case and empty inputs, and compare with its reference SQL where available."""

import importlib
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from fetemart.cli import discover_jobs
from fetemart.plans.warehouse.full_run import warehouse_load
from tests.support import assert_same_rows, connect_duckdb, query_duckdb

# Exclude warehouse_load: it runs as part of the recovery drill and has its own tests.
JOBS = {name: job for name, job in discover_jobs().items() if job is not warehouse_load}

EXPECTED_SHAPES = ConfigParser()
EXPECTED_SHAPES.read_string(Path(__file__).with_name("result_shapes.ini").read_text())


def get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{job_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, start_job):
    for item in request.session.items:
        if item.module is request.module:
            start_job(
                JOBS[item.callspec.params["name"]], item.callspec.params["folder"]
            )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_job_output_matches_expected_schema_and_reference_sql(
    result, exports, name, folder
):
    rows = result(JOBS[name], folder)
    assert rows.schema.types == result(JOBS[name]).schema.types
    assert rows.num_rows or folder == "empty"
    if name in EXPECTED_SHAPES:
        schema = from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
        columns = [f"{field.name} {field.dataType.simpleString()}" for field in schema]
        assert columns == EXPECTED_SHAPES[name]["columns"].replace("\n", " ").split(
            ", "
        )
        if unique_key := EXPECTED_SHAPES[name].get("key"):
            assert (
                rows.group_by(unique_key.split(", ")).aggregate([]).num_rows
                == rows.num_rows
            )
    if sql := get_reference_sql(name):
        assert_same_rows(rows, query_duckdb(connect_duckdb(exports[folder]), sql))
