"""Pre-load validation of the warehouse schema's foreign key, business key and column length constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from fetemart.functions.arithmetic import zero_if_null
from fetemart.functions.dates import in_calendar
from fetemart.functions.text import fingerprint
from fetemart.operators.frames import union_all
from fetemart.sources.schemas import (
    BENEFICIARY,
    COMPETITOR,
    COMPLAINT,
    EVALUATION,
    EVENT,
    PROVIDER,
    RESERVATION,
    REVIEW,
    SERVICE,
    VISITORS,
    Sheet,
)
from fetemart.sources.sheets import Sheets

# (child, parent) pairs, where the child sheet references the parent's key.
ID_FOREIGN_KEYS = (
    (RESERVATION, SERVICE),
    (RESERVATION, EVENT),
    (SERVICE, PROVIDER),
    (EVENT, BENEFICIARY),
    (EVALUATION, RESERVATION),
    (COMPLAINT, BENEFICIARY),
    (COMPLAINT, PROVIDER),
)
DATE_FOREIGN_KEYS = (
    (RESERVATION, "reservation_date"),
    (EVENT, "event_date"),
    (VISITORS, "date"),
)
KEYED_SHEETS = (
    RESERVATION,
    EVENT,
    SERVICE,
    PROVIDER,
    BENEFICIARY,
    EVALUATION,
    COMPLAINT,
    REVIEW,
    COMPETITOR,
)

# Declared maximum lengths of the staging columns, in characters.
COLUMN_WIDTHS = {
    BENEFICIARY: {"first_name": 100, "last_name": 100, "email": 255, "phone": 50},
    PROVIDER: {
        "name": 255,
        "service_type": 100,
        "email": 255,
        "phone": 50,
        "city": 100,
    },
    SERVICE: {"title": 255},
    EVENT: {"title": 255, "type": 100},
    RESERVATION: {"status": 50},
    COMPLAINT: {"subject": 100, "status": 50},
}


def _count_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col("count"))))


def _summarise_foreign_key(
    sheet: Sheet, column: str, value_counts: DataFrame
) -> DataFrame:
    """Count nulls and orphans from one row per distinct ``value``, with its ``count`` and ``found`` flag."""
    is_orphan = isnotnull("value") & ~col("found")
    return value_counts.agg(
        lit(sheet.name).alias("table_name"),
        lit(column).alias("column_name"),
        zero_if_null(F.sum("count")).alias("total_rows"),
        _count_rows_where(isnull("value")).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def _check_id_foreign_key(sheets: Sheets, child: Sheet, parent: Sheet) -> DataFrame:
    # Union and aggregate instead of joining, so hot keys are partially aggregated before the shuffle.
    def select_keys(sheet: Sheet, is_target: bool) -> DataFrame:
        return sheets.typed(sheet).select(
            col(parent.key).alias("value"), lit(is_target).alias("is_target")
        )

    all_keys = select_keys(child, False).unionByName(select_keys(parent, True))
    value_counts = all_keys.groupBy("value").agg(
        count_if(~col("is_target")).alias("count"), F.max("is_target").alias("found")
    )
    return _summarise_foreign_key(child, parent.key, value_counts)


def _check_date_foreign_key(sheets: Sheets, sheet: Sheet, column: str) -> DataFrame:
    date_counts = (
        sheets.typed(sheet).groupBy(col(column).cast("date").alias("value")).count()
    )
    return _summarise_foreign_key(
        sheet, column, date_counts.withColumn("found", in_calendar("value"))
    )


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphan rows for each foreign key to another sheet or to the calendar."""
    sheets = Sheets.exported(spark, source_dir)
    id_checks = [
        _check_id_foreign_key(sheets, child, parent)
        for child, parent in ID_FOREIGN_KEYS
    ]
    date_checks = [
        _check_date_foreign_key(sheets, sheet, column)
        for sheet, column in DATE_FOREIGN_KEYS
    ]
    return union_all(id_checks + date_checks)


def _summarise_business_key(sheet: Sheet, raw_df: DataFrame) -> DataFrame:
    # Rows sharing a key conflict if their min and max hashes differ. This needs only one shuffle of small rows.
    row_hash = fingerprint(name for name in sheet.columns if name != sheet.key)
    key_stats = raw_df.groupBy(sheet.parsed_key().alias("key")).agg(
        count("*").alias("count"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
    )
    has_key = isnotnull("key")
    return key_stats.agg(
        lit(sheet.name).alias("table_name"),
        zero_if_null(F.sum("count")).alias("total_rows"),
        _count_rows_where(~has_key).alias("null_key_rows"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("count") > 1)).alias("repeated_keys"),
        count_if(has_key & col("conflicts")).alias("conflicting_keys"),
    )


def business_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that business keys are non-null and unique, distinguishing exact duplicates from conflicting rows."""
    sheets = Sheets.exported(spark, source_dir)
    audit = union_all(
        _summarise_business_key(sheet, sheets.raw(sheet)) for sheet in KEYED_SHEETS
    )
    return audit.withColumn(
        "passes", (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
    )


def _summarise_column_lengths(
    sheet: Sheet, raw_df: DataFrame, widths: dict[str, int]
) -> DataFrame:
    length_stats = (
        struct(
            lit(width).alias("max_allowed"),
            F.max(length(name)).alias("longest"),
            count_if(length(name) > width).alias("violations"),
            F.min(when(length(name) > width, col("row_no"))).alias("first_row_no"),
        ).alias(name)
        for name, width in widths.items()
    )
    return (
        raw_df.agg(lit(sheet.name).alias("table_name"), *length_stats)
        .unpivot("table_name", list(widths), "column_name", "finding")
        .select("table_name", "column_name", "finding.*")
    )


def column_length_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values that exceed each column's declared width and report the first violating row."""
    sheets = Sheets.exported(spark, source_dir)
    return union_all(
        _summarise_column_lengths(sheet, sheets.raw(sheet), widths)
        for sheet, widths in COLUMN_WIDTHS.items()
    )
