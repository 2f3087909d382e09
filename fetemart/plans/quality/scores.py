"""Completeness, uniqueness and date validity scores for the raw sheets."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    inline,
    lit,
    row_number,
    when,
)

from fetemart.functions.arithmetic import PERCENT_TYPE, zero_if_null, percentage
from fetemart.functions.parsing import keep_text, parse_any_date
from fetemart.functions.text import NON_PADDING_PATTERN, fingerprint
from fetemart.operators.frames import constant_rows, union_all
from fetemart.sources.schemas import EXPORTED_SHEETS, LOAD_COLUMNS
from fetemart.sources.sheets import Sheets

QUALITY_THRESHOLD = 95

# A column is treated as a date column if its name contains one of these keywords.
DATE_KEYWORDS = ("date", "time")


def build_cell_count_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL expressions for a row's ``cells``, ``filled_cells``, ``date_cells`` and ``valid_dates`` counts."""
    date_columns = [
        name
        for name in columns
        if any(keyword in name.lower() for keyword in DATE_KEYWORDS)
    ]

    def count_non_null_sql(exprs: Iterable[str]) -> str:
        return " + ".join(["0", *(f"int({expr} IS NOT NULL)" for expr in exprs)])

    return [
        f"{len(columns)} AS cells",
        f"{count_non_null_sql(map(keep_text.sql, columns))} AS filled_cells",
        f"{len(date_columns)} AS date_cells",
        f"{count_non_null_sql(map(parse_any_date.sql, date_columns))} AS valid_dates",
    ]


def _weighted_percentage(
    numerator: str, denominator: str, weight: Column | int
) -> Column:
    return percentage(F.sum(col(numerator) * weight), F.sum(col(denominator) * weight))


def _coalesce_percent(score: Column, default: int) -> Column:
    return coalesce(score, lit(default).cast(PERCENT_TYPE))


def completeness(weight: Column | int = 1) -> Column:
    """Aggregate the ``build_cell_count_exprs`` counts into the percentage of non-null cells."""
    return _weighted_percentage("filled_cells", "cells", weight).alias("completeness")


def validity(weight: Column | int = 1) -> Column:
    """Aggregate the ``build_cell_count_exprs`` counts into the percentage of valid dates (100 if no date cells)."""
    return _coalesce_percent(
        _weighted_percentage("valid_dates", "date_cells", weight), 100
    ).alias("validity")


def score_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute completeness, uniqueness, validity and their mean, ``overall``, in one scan of each all-string table.

    Rows are compared by a 128-bit hash to avoid shuffling the raw text.
    """

    def aggregate_distinct_rows(name: str, df: DataFrame) -> DataFrame:
        counts = [F.expr(expr) for expr in build_cell_count_exprs(df.columns)]
        hashes = [fingerprint(df.columns, seed).alias(f"hash{seed}") for seed in (0, 1)]
        return df.groupBy(*hashes, *counts).agg(
            count("*").alias("copies"), lit(name).alias("table_name")
        )

    table_names = constant_rows(spark, explode(lit(list(tables))).alias("table_name"))
    row_count = col("copies")
    uniqueness = _coalesce_percent(
        percentage(count(row_count), F.sum(row_count)), 100
    ).alias("uniqueness")
    overall = (col("completeness") + col("uniqueness") + col("validity")) / 3
    return (
        union_all(
            [*starmap(aggregate_distinct_rows, tables.items()), table_names], pad=True
        )
        .groupBy("table_name")
        .agg(completeness(row_count), uniqueness, validity(row_count))
        .withColumn("overall", overall.cast(PERCENT_TYPE))
    )


def count_missing_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, blank count and null percentage for each column of each table."""

    def count_nulls_and_blanks(df: DataFrame) -> DataFrame:
        column_stats_sql = ", ".join(
            f"struct('{name}' AS column_name, count_if(`{name}` IS NULL) AS null_cells, "
            f"count_if(`{name}` NOT RLIKE r'{NON_PADDING_PATTERN}') AS blank_cells)"
            for name in df.columns
        )
        return df.selectExpr(
            "count(*) AS total_rows", f"array({column_stats_sql}) AS gaps"
        )

    return (
        union_all(
            count_nulls_and_blanks(df).withColumn("table_name", lit(name))
            for name, df in tables.items()
        )
        .select("table_name", "total_rows", inline("gaps"))
        .withColumn(
            "missing_pct", _coalesce_percent(percentage("null_cells", "total_rows"), 0)
        )
        .drop("total_rows")
    )


def _read_raw_sheets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    sheets = Sheets.exported(spark, source_dir)
    return {
        sheet.name: sheets.raw(sheet).drop(*LOAD_COLUMNS) for sheet in EXPORTED_SHEETS
    }


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every sheet, add the mean score as table 'ALL', and check each against the 95% threshold."""
    sheet_scores = score_tables(
        spark, _read_raw_sheets(spark, source_dir)
    ).withColumnRenamed("table_name", "sheet")
    is_sheet_row = grouping("sheet") == 0
    report = sheet_scores.rollup("sheet").agg(
        *(
            when(is_sheet_row, F.max(score)).alias(score)
            for score in ("completeness", "uniqueness", "validity")
        ),
        avg("overall").cast(PERCENT_TYPE).alias("overall"),
    )
    return report.select(
        coalesce("sheet", lit("ALL")).alias("table_name"),
        *report.drop("sheet").columns,
        (zero_if_null("overall") >= QUALITY_THRESHOLD).alias("meets_threshold"),
    )


def missing_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the null percentage of every column, ranked by descending null count within each sheet."""
    missing_counts = count_missing_cells(_read_raw_sheets(spark, source_dir))
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("null_cells"), "column_name"
    )
    return missing_counts.withColumn("position", row_number().over(rank_window))
