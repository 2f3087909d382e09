"""End-to-end warehouse load: staging, thirteen dimensions, the main fact and its constraint checks."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fetemart.operators.frames import union_all
from fetemart.plans.staging.loads import stage_sheets
from fetemart.plans.warehouse import dimensions, facts
from fetemart.plans.warehouse.integrity import check_constraints, enforce_constraints
from fetemart.plans.warehouse.loader import refresh_dimensions
from fetemart.plans.warehouse.revenues import REVENUES
from fetemart.sources.schemas import EXPORTED_SHEETS, WORKBOOK_SHEETS
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store


def load_warehouse(
    exports: Sheets,
    warehouse: Store,
    stop_after: Literal["staging", "dimensions"] | None = None,
) -> None:
    """Stage the exports, load the dimensions and the fact, then enforce the constraints.

    Each table records the fingerprint of its source exports, so a restart resumes where the last run
    stopped, a rerun on the same exports writes nothing, and a changed export reloads only its
    downstream tables.
    """
    labels = {
        sheet: exports.fingerprint([sheet])
        for sheet in EXPORTED_SHEETS + WORKBOOK_SHEETS
    }
    stale_sheets = [
        sheet
        for sheet, label in labels.items()
        if not warehouse.table(sheet.name).is_at(label)
    ]
    stage_sheets(exports, stale_sheets, warehouse)
    if stop_after == "staging":
        return
    staged_sheets = exports.as_staged_in(warehouse)
    refresh_dimensions(dimensions.ALL, staged_sheets, warehouse)
    if stop_after == "dimensions":
        return
    facts.load_fact(facts.STRICT, staged_sheets, warehouse)
    enforce_constraints(facts.STRICT, dimensions.ALL, warehouse)


def get_table_sizes(warehouse: Store) -> DataFrame:
    """Return the row count and maximum surrogate key of each dimension and of the main fact."""
    surrogate_keys = {
        dimension.name: dimension.surrogate for dimension in dimensions.ALL
    }
    surrogate_keys[facts.STRICT.name] = dimensions.RESERVATION.surrogate
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("stored_rows"),
            F.max(key).cast("bigint").alias("max_key"),
        )
        for name, key in surrogate_keys.items()
    )


def warehouse_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the warehouse load (staging, dimensions, fact and checks) and return the table sizes."""
    warehouse = Store(spark, output_dir)
    load_warehouse(Sheets.exported(spark, source_dir), warehouse)
    return get_table_sizes(warehouse)


def warehouse_full_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise load recovery and idempotency: stop after the dimensions, resume, then rerun.

    Returns the table sizes, which match those of a single uninterrupted ``warehouse_load``.
    """
    warehouse = Store(spark, output_dir)
    for stop_after in ("dimensions", None, None):
        load_warehouse(Sheets.exported(spark, source_dir), warehouse, stop_after)
    return get_table_sizes(warehouse)


def star_constraint_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the thirteen business keys and sixteen foreign keys of the stored revenue star schema."""
    sheets = Sheets.exported(spark, source_dir)
    warehouse = Store(spark, output_dir)
    refresh_dimensions([dimensions.DATE], sheets, warehouse)
    facts.load_fact(REVENUES, sheets, warehouse)
    return check_constraints(REVENUES, dimensions.ALL, warehouse)
