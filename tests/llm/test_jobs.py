"""Test corpus jobs on edge-case and empty tables, and against their reference SQL. The corrupted text is synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from fetemart.llm import jobs, sql
from tests.llm.support import sample_folder, with_clashing_columns
from tests.support import assert_same_rows, query_duckdb

QUESTION = b"what is the answer to this question"
TABLES = {
    "documents": (
        "doc_id long, text binary, lang string, source string, n_chars long",
        [
            (1, QUESTION, "en", "web", 35),
            (2, QUESTION, None, None, None),
            (3, None, "en", "web", 0),
            (4, b"cut in the middle of \xe2\x82 a character \xff", "en", "", -1),
            (None, None, None, None, None),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (1, 1, 0), (4, None, 1), (None, None, None)],
    ),
    "benchmark": (
        "item_id long, text binary",
        [(None, QUESTION), (1, None), (2, b"\xff")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [(n, [1.0], 1) for n in range(4)] + [(None,) * 3],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[bool, str]:
    """Write the test tables and return their folders, keyed by True for edge-case tables and False for empty ones."""
    paths = {
        populated: str(tmp_path_factory.mktemp("corpus")) for populated in (True, False)
    }
    for name, (schema, rows) in TABLES.items():
        df = with_clashing_columns(spark.createDataFrame(rows, schema)).withColumn(
            "held_out", lit("no")
        )
        if "text" in df.columns:
            df = df.withColumn("text", col("text").cast("string"))
        for populated, folder in paths.items():
            df.filter(lit(populated)).coalesce(1).write.parquet(
                f"{folder}/{name}.parquet"
            )
    return paths


@pytest.mark.parametrize("job", jobs.JOBS)
def test_handles_edge_case_and_empty_tables(spark, folders, job):
    edge_case_df = job(spark, folders[True])
    empty_df = job(spark, folders[False])
    assert len(edge_case_df.collect()) == (2 if job is jobs.benchmark_leaks else 5)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.embedding_near_duplicates, sql.EMBEDDING_NEAR_DUPLICATES_SQL),
        (jobs.text_near_duplicates, sql.TEXT_NEAR_DUPLICATES_SQL),
        (jobs.benchmark_leaks, sql.BENCHMARK_LEAKS_SQL),
    ],
    ids=["embeddings", "texts", "leaks"],
)
def test_exact_searches_match_reference_sql(spark, job, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_folder()}/{name}.parquet'"
        )
    expected = query_duckdb(connection, statement)
    assert expected.num_rows
    assert_same_rows(job(spark, sample_folder()), expected)


def test_sharding_treats_null_text_as_empty(spark, folders):
    assert jobs.document_shards(spark, folders[True]).filter("doc_id = 3").first()[
        :3
    ] == (3, 16, 0)
