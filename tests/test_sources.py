import csv
import random
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when
from fetemart.sources.delimited import PIPE_DELIMITED, HEADERLESS_CSV, SPREADSHEET_CSV
from fetemart.sources.intake import append_delivery
from fetemart.sources.schemas import VISITORS
from fetemart.sources.scratch import CHECKPOINT_DIR_SETTING, materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "dialect", [PIPE_DELIMITED, HEADERLESS_CSV], ids=["bar", "headerless"]
)
def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path, dialect):
    # Generate text from the special characters that can break delimited file parsing.
    rng, tokens = random.Random(3), [
        *"|,\"'\\\n\r\t #a\x00\x1a\x85\u2028\ufeff\uffff🎉",
        "\r\n",
        '""',
        "null",
        "\\N",
    ]
    texts = [
        *tokens,
        "x" * 70_000,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(6000)),
    ]
    rows = [
        (row_no, text, rng.choice([None, *texts[:99]]))
        for row_no, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "row_no bigint, first string, second string")
    dialect.write(df, f"{tmp_path}/files")
    assert_same_rows(dialect.read(spark, f"{tmp_path}/files", df.schema), df)


def test_csv_export_with_ragged_lines_is_read_as_text(spark, tmp_path):
    lines = [
        "row_no,drop_date,id,date,visitors,reservations",
        "1,2024-01-01, 7 ,,12x",
        '2,2024-01-02,8,"a,b",1,2,surplus',
    ]
    (tmp_path / "stg_visitors.csv").write_text("\r\n".join(lines))
    rows = (
        Sheets.exported(spark, str(tmp_path)).raw(VISITORS).drop("drop_date").collect()
    )
    assert rows == [(1, " 7 ", None, "12x", None), (2, "8", "a,b", "1", "2")]


def test_append_delivery_numbers_rows_in_delivery_and_file_order(spark, tmp_path):
    for name, ids in (("b.csv", [3, 4]), ("a.csv", [9, 1]), ("later.csv", [2])):
        (tmp_path / name).write_text(
            "id,date,visitors,reservations\n" + "".join(f"{id},,,\n" for id in ids)
        )
    for names, day in ((["b.csv", "a.csv"], 1), (["later.csv"], 2)):
        append_delivery(
            spark,
            f"{tmp_path}/out",
            VISITORS,
            [f"{tmp_path}/{name}" for name in names],
            date(2024, 1, day),
        )
    df = (
        Sheets.exported(spark, f"{tmp_path}/out")
        .raw(VISITORS)
        .select("row_no", F.day("drop_date"), "id")
    )
    assert sorted(df.collect()) == [
        (1, 1, "9"),
        (2, 1, "1"),
        (3, 1, "3"),
        (4, 1, "4"),
        (5, 2, "2"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Store(spark, str(tmp_path)).table("numbers")
    table.replace(spark.range(9))
    table.replace(spark.range(2), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stop"))
            ),
            "second",
        )

    reopened = Store(spark, str(tmp_path)).table("numbers")
    assert reopened.is_at("first") and not reopened.is_at("second")
    reopened.append(spark.range(2, 4))
    assert_same_rows(reopened.read(), spark.range(4))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    Store(spark, str(tmp_path)).table("t").replace(
        spark.range(0).withColumn("year", lit(1)), partition_by=["year"]
    )
    assert Store(spark, str(tmp_path)).read("t").columns == ["id", "year"]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize(("cell", "splits"), [('a,"b" c', True), ("two\nlines", False)])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, cell, splits
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = [(str(i), cell if i == 1500 else "plain") for i in range(2000)]
    with open(tmp_path / "sheet.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *rows])
    df = SPREADSHEET_CSV.read(
        session, f"{tmp_path}/sheet.csv", "id string, text string"
    )
    assert sorted(df.collect()) == sorted(rows)
    assert (df.select(spark_partition_id()).distinct().count() > 1) == splits


def test_stored_table_is_smaller_than_default_parquet(spark, tmp_path):
    keys_df = spark.range(100_000, numPartitions=1)
    keys_df.write.parquet(f"{tmp_path}/plain")
    Store(spark, str(tmp_path)).table("stored").replace(keys_df)
    baseline_path, stored_path = (
        next((tmp_path / name).rglob("*.parquet")) for name in ("plain", "stored")
    )
    assert pq.read_table(stored_path) == pq.read_table(baseline_path)
    assert stored_path.stat().st_size < baseline_path.stat().st_size / 2
