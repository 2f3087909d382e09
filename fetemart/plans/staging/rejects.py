"""Parse and validate reservations, quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from fetemart.functions.text import is_blank
from fetemart.operators.dedup import deduplicate_by_row_no
from fetemart.session import run_concurrently
from fetemart.sources.schemas import LOAD_COLUMNS, RESERVATION
from fetemart.sources.scratch import cached
from fetemart.sources.sheets import Sheets, parse_sheet
from fetemart.sources.store import Store

ACCEPTED_TABLE = "reservation_accepted"
QUARANTINE_TABLE = "reservation_quarantine"

# Order matters: a rejected row's error code is the first of these columns that is missing or unparseable.
REQUIRED_COLUMNS = (
    "id_reservation",
    "id_service",
    "id_event",
    "reservation_date",
    "final_price",
    "status",
)


def validate_reservations(raw_df: DataFrame) -> DataFrame:
    """Parse raw reservations, populating ``error_code``, ``error_message`` and ``raw_cells`` for invalid rows."""
    raw_cells = col("raw_cells")
    error_code = coalesce(*(when(isnull(name), name) for name in REQUIRED_COLUMNS))
    invalid_value = coalesce(
        *(when(col("error_code") == name, raw_cells[name]) for name in REQUIRED_COLUMNS)
    )
    error_detail = when(is_blank(invalid_value), " is missing").otherwise(
        concat(lit(" is unreadable: "), invalid_value)
    )
    return (
        parse_sheet(raw_df, RESERVATION, keep_raw="raw_cells")
        .withColumn("error_code", error_code)
        .withColumn("error_message", concat("error_code", error_detail))
        .withColumn("raw_cells", when(isnotnull("error_code"), raw_cells))
    )


def split_accepted_and_quarantined(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Split validated rows into accepted and quarantined DataFrames, keyed by table name."""
    is_rejected = isnotnull("error_code")
    return {
        ACCEPTED_TABLE: validated_df.filter(~is_rejected).select(
            *LOAD_COLUMNS, *REQUIRED_COLUMNS
        ),
        QUARANTINE_TABLE: validated_df.filter(is_rejected),
    }


def reservation_reject_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw reservations and quarantine invalid rows instead of failing the load.

    Returns the union of the accepted and quarantine tables.
    """
    store = Store(spark, output_dir)
    with cached(
        validate_reservations(
            deduplicate_by_row_no(Sheets.exported(spark, source_dir).raw(RESERVATION))
        )
    ) as validated_df:
        outputs = split_accepted_and_quarantined(validated_df)
        accepted_df, rejected_df = run_concurrently(
            spark, lambda name: store.table(name).replace(outputs[name]), outputs
        )
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(
        "row_no", *REQUIRED_COLUMNS, "error_code", "error_message"
    )
