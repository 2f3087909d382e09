"""Keep-first deduplication with an audit trail of the removed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lower, struct

from fetemart.functions.text import is_blank
from fetemart.operators.dedup import first_per_key
from fetemart.operators.frames import drop_null_rows
from fetemart.operators.lookup import lookup
from fetemart.sources.schemas import BENEFICIARY, RESERVATION, Sheet
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store


def split_duplicates(
    sheets: Sheets, sheet: Sheet, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Write the first row per business key and its duplicates to separate tables, and return both.

    Each removed row appears once, with ``removed_copies``, ``kept_row_no`` and a ``differs`` flag for
    raw values that differ from the kept row. Rows with a null or unparseable key are in neither table.
    """
    key = sheet.key
    keyed_df = (
        sheets.raw(sheet).withColumn(key, sheet.parsed_key()).filter(isnotnull(key))
    )
    first_rows = first_per_key(keyed_df, key, extra=[count("*").alias("source_rows")])
    deduplicated = store.table(f"{sheet.name}_kept").replace(first_rows)

    non_key_values = struct(*(name for name in sheet.columns if name != key))
    duplicate_keys = deduplicated.filter(col("source_rows") > 1).select(
        key, col("row_no").alias("kept_row_no"), non_key_values.alias("kept")
    )
    is_kept = col("row_no") == col("kept_row_no")
    duplicates = (
        drop_null_rows(lookup(keyed_df, duplicate_keys, key), "kept_row_no")
        .groupBy(
            *keyed_df.columns,
            "kept_row_no",
            (non_key_values != col("kept")).alias("differs"),
        )
        .agg((count("*") - is_kept.cast("int")).alias("removed_copies"))
    )
    return deduplicated, store.table(f"{sheet.name}_removed").replace(
        duplicates.filter(col("removed_copies") > 0)
    )


def reservation_duplicates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the reservation rows removed by deduplication, flagging those that differ from the kept row."""
    _, duplicates = split_duplicates(
        Sheets.exported(spark, source_dir), RESERVATION, Store(spark, output_dir)
    )
    return duplicates.select(
        "row_no", "id_reservation", "kept_row_no", "removed_copies", "differs"
    )


def beneficiary_dedup_ignore_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first beneficiary per case-insensitive email, with source row and distinct id counts."""
    beneficiaries = (
        Sheets.exported(spark, source_dir).typed(BENEFICIARY).filter(~is_blank("email"))
    )
    keyed_df = beneficiaries.select(
        lower("email").alias("email_key"), "row_no", "id_beneficiary", "email"
    )
    first_per_email_and_id = first_per_key(
        keyed_df, "email_key", "id_beneficiary", extra=[count("*").alias("rows")]
    )
    first_per_email = first_per_key(
        first_per_email_and_id,
        "email_key",
        extra=[F.sum("rows").alias("source_rows"), count("*").alias("distinct_ids")],
    )
    return first_per_email.select(*keyed_df.columns, "source_rows", "distinct_ids")
