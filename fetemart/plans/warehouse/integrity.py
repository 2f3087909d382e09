"""Validate star schema constraints on the stored tables, since Parquet does not enforce them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from fetemart.operators.frames import (
    constant_rows,
    inline_constants,
    union_all,
    drop_null_rows,
)
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.facts import Fact, read_fact
from fetemart.plans.warehouse.loader import Dimension
from fetemart.sources.store import Store

REPORT_TABLE = "constraint_report"


class IntegrityError(RuntimeError):
    """Raised when the stored warehouse violates a constraint."""


def _get_foreign_keys(fact: Fact, columns: Sequence[str]) -> dict[str, Dimension]:
    date_columns = [
        name
        for name in columns
        if name.endswith("_date_fk") or name == dimensions.DATE.surrogate
    ]
    return {
        dimension.surrogate: dimension for dimension in fact.dimensions
    } | dict.fromkeys(date_columns, dimensions.DATE)


def _run_bitmap_checks(keys: DataFrame, is_foreign_key: Column) -> list[Row]:
    """Return ``checked_rows`` and a ``doubtful`` flag (possible violation) for each check that has keys.

    Each key's ``number`` maps to one bit, packed 64 per row for the shuffle. Equal keys share a bit, so a duplicate
    or null key gives fewer set bits than rows, and an orphaned foreign key sets a bit absent from the dimension.
    """
    bit_mask = expr("shiftleft(1L, int(number & 63))")
    row_count = col("uses")
    checked_bits = col("used")
    bitmaps = keys.groupBy("check_no", shiftright("number", 6)).agg(
        count_if("is_use").alias("uses"),
        zeroifnull(bit_or(when(col("is_use"), bit_mask))).alias("used"),
        zeroifnull(bit_or(when(~col("is_use"), bit_mask))).alias("held"),
    )
    possible_violation = when(
        is_foreign_key, checked_bits.bitwiseAND(col("held")) != checked_bits
    ).otherwise(bit_count(checked_bits) < row_count)
    totals = bitmaps.groupBy("check_no").agg(
        F.sum(row_count).alias("checked_rows"),
        bool_or(possible_violation).alias("doubtful"),
    )
    return totals.collect()


def _violating_rows(keys: DataFrame, is_foreign_key: Column) -> dict[int, int]:
    """Count the violating rows per check: orphaned foreign keys, or null or duplicate business keys."""
    row_count = col("uses")
    is_violation = when(is_foreign_key, col("members") == 0).otherwise(
        isnull("number") | (row_count > 1)
    )
    counts = keys.groupBy("check_no", "number", "text").agg(
        count_if("is_use").alias("uses"), count_if(~col("is_use")).alias("members")
    )
    return dict(
        counts.filter(is_violation).groupBy("check_no").agg(F.sum(row_count)).collect()
    )


def check_constraints(
    fact: Fact, dimensions_to_check: Sequence[Dimension], warehouse: Store
) -> DataFrame:
    """Return a report with one row per foreign key of the fact and per business key of ``dimensions_to_check``.

    A single bitmap aggregation screens the keys for all checks, so a valid fact is scanned only once.
    Exact per-key counts run only for checks flagged as possible violations.
    """
    fact_df = read_fact(fact, warehouse)
    foreign_keys = _get_foreign_keys(fact, fact_df.columns)
    checks = [(fact.name, column, "foreign key") for column in foreign_keys]
    checks += [
        (dimension.name, dimension.key, "unique") for dimension in dimensions_to_check
    ]

    def read_dimension_keys(
        dimension: Dimension, check_no: int, key: str, is_checked_key: bool
    ) -> DataFrame:
        dimension_df = warehouse.read(dimension.name)
        number_expr = f"bigint({key})"
        text_expr = "string(NULL)"
        if dict(dimension_df.dtypes)[key] == "string":
            number_expr = f"if({key} IS NULL, NULL, xxhash64({key}))"
            text_expr = key
        columns = {
            "check_no": check_no,
            "number": number_expr,
            "text": text_expr,
            "is_use": is_checked_key,
        }
        return dimension_df.selectExpr(
            *(f"{value} AS {name}" for name, value in columns.items())
        )

    fact_keys_df = fact_df.select(
        posexplode(array(*foreign_keys)).alias("check_no", "number"),
        lit(True).alias("is_use"),
    )
    key_dfs = [
        drop_null_rows(fact_keys_df, "number"),
        *(
            read_dimension_keys(dimension, check_no, dimension.surrogate, False)
            for check_no, dimension in enumerate(foreign_keys.values())
        ),
        *(
            read_dimension_keys(dimension, check_no, dimension.key, True)
            for check_no, dimension in enumerate(dimensions_to_check, len(foreign_keys))
        ),
    ]
    keys = union_all(key_dfs, pad=True)
    is_foreign_key = col("check_no") < len(foreign_keys)
    bitmap_results = _run_bitmap_checks(keys, is_foreign_key)
    row_counts = {row.check_no: row.checked_rows for row in bitmap_results}
    flagged_checks = [row.check_no for row in bitmap_results if row.doubtful]
    violations = (
        _violating_rows(
            keys.filter(col("check_no").isin(flagged_checks)), is_foreign_key
        )
        if flagged_checks
        else {}
    )
    report = inline_constants(
        "table_name string, column_name string, constraint_type string, checked_rows bigint, violating_rows bigint",
        (
            (*check, row_counts.get(check_no, 0), violations.get(check_no, 0))
            for check_no, check in enumerate(checks)
        ),
    )
    return constant_rows(warehouse.spark, report)


def enforce_constraints(
    fact: Fact, dimensions_to_check: Sequence[Dimension], warehouse: Store
) -> None:
    """Raise ``IntegrityError`` on any violation. Results are stored in ``REPORT_TABLE`` and reused until a table changes."""
    label = f"v{sum(warehouse.table(table.name).version() for table in (fact, *dimensions_to_check))}"
    report = warehouse.table(REPORT_TABLE)
    if not report.is_at(label):
        report.replace(check_constraints(fact, dimensions_to_check, warehouse), label)
    failed_checks = report.read().filter(col("violating_rows") > 0).collect()
    if failed_checks:
        messages = (
            f"{row.table_name}.{row.column_name}: {row.violating_rows} rows"
            for row in failed_checks
        )
        raise IntegrityError("; ".join(messages))
