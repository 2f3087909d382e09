"""Ingest plain spreadsheet files, which have no load metadata columns, into a sheet's export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from fetemart.operators.numbering import rank_rows
from fetemart.sources import files
from fetemart.sources.delimited import SPREADSHEET_CSV, CsvDialect
from fetemart.sources.schemas import Sheet


def append_delivery(
    spark: SparkSession,
    export_dir: str,
    sheet: Sheet,
    paths: Sequence[str],
    drop_date: date,
    dialect: CsvDialect = SPREADSHEET_CSV,
) -> None:
    """Append delimited files, such as the tabs of one workbook, to a sheet's export as one delivery.

    Row numbers continue from the export's maximum ``row_no``, ordered by file path and then by line.
    """
    export_path = f"{export_dir}/{sheet.name}.parquet"
    max_row_no = None
    if files.exists(spark, export_path):
        max_row_no = (
            spark.read.schema(sheet.schema)
            .parquet(export_path)
            .agg(F.max("row_no"))
            .first()[0]
        )
    raw_df = dialect.read(spark, list(paths), sheet.cell_schema).select(
        "*",
        col("_metadata.file_path").alias("_file"),
        monotonically_increasing_id().alias("_line"),
    )
    numbered_df = rank_rows(
        raw_df, ["_file", "_line"], "row_no", start=(max_row_no or 0) + 1
    )
    numbered_df.select(
        "row_no", lit(drop_date).alias("drop_date"), *sheet.columns
    ).write.parquet(export_path, mode="append")
