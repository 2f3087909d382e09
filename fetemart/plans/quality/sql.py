"""DuckDB reference queries for the data quality jobs."""

from fetemart.plans.quality.constraints import (
    COLUMN_WIDTHS,
    DATE_FOREIGN_KEYS,
    ID_FOREIGN_KEYS,
    KEYED_SHEETS,
)
from fetemart.plans.sql import (
    ENTITIES_CTE,
    as_id,
    as_iso_date,
    as_stamp,
    blank,
    percentage,
    trimmed,
    union_all,
)
from fetemart.sources.schemas import EXPORTED_SHEETS, Sheet

_DATE_COLUMNS = dict(DATE_FOREIGN_KEYS)


def completeness(sheet: Sheet) -> str:
    """Return a SQL aggregate for the percentage of non-null cells in the sheet."""
    return percentage(
        " + ".join(f"count({column})" for column in sheet.columns),
        f"count(*) * {len(sheet.columns)}",
    )


def validity(sheet: Sheet) -> str:
    """Return a SQL aggregate for the percentage of the sheet's date cells that can be parsed."""
    column = _DATE_COLUMNS.get(sheet, "'2000-01-01'")
    valid_count = f"count(coalesce({as_stamp(column)}, {as_iso_date(column)}))"
    return f"coalesce({percentage(valid_count, 'count(*)')}, 100)::DECIMAL(5,2)"


_SHEET_SCORES = union_all(
    f"""SELECT '{sheet.name}' AS table_name, {completeness(sheet)} AS completeness,
               coalesce({percentage(f"count(DISTINCT [{', '.join(sheet.columns)}])", "count(*)")}, 100)::DECIMAL(5,2)
                   AS uniqueness,
               {validity(sheet)} AS validity
        FROM {sheet.name}""" for sheet in EXPORTED_SHEETS
)

QUALITY_REPORT_SQL = f"""
WITH scored AS (
    SELECT *, {percentage("((completeness + uniqueness + validity) * 100)::BIGINT", "30000")} AS overall
    FROM ({_SHEET_SCORES}))
SELECT *, coalesce(overall >= 95, false) AS meets_threshold
FROM (FROM scored UNION ALL BY NAME
      SELECT 'ALL' AS table_name, {percentage("(sum(overall) * 100)::BIGINT", "10000 * count(overall)")} AS overall
      FROM scored)
"""

_MISSING_COUNTS = union_all(
    f"""SELECT '{sheet.name}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_cells,
               count(*) FILTER ({trimmed(column)} = '') AS blank_cells,
               coalesce({percentage("null_cells", "count(*)")}, 0)::DECIMAL(5,2) AS missing_pct
        FROM {sheet.name}"""
    for sheet in EXPORTED_SHEETS
    for column in sheet.columns
)

MISSING_BY_COLUMN_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY null_cells DESC, column_name)::INT AS position
FROM ({_MISSING_COUNTS})
"""


def _foreign_key_check_sql(
    table: str, column: str, value_expr: str, orphan_condition: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count(value) AS null_rows, count(value) FILTER (is_orphan) AS orphan_rows,
               count(DISTINCT value) FILTER (is_orphan) AS orphan_values
        FROM (SELECT value, {orphan_condition} AS is_orphan FROM (SELECT {value_expr} AS value FROM {table}))"""


FOREIGN_KEY_ORPHANS_SQL = union_all(
    [
        *(
            _foreign_key_check_sql(
                child.name,
                parent.key,
                as_id(parent.key),
                f"NOT EXISTS (FROM {parent.name} WHERE {as_id(parent.key)} = value)",
            )
            for child, parent in ID_FOREIGN_KEYS
        ),
        *(
            _foreign_key_check_sql(
                sheet.name,
                column,
                f"({as_stamp(column)})::DATE",
                "year(value) NOT BETWEEN 2022 AND 2026",
            )
            for sheet, column in DATE_FOREIGN_KEYS
        ),
    ]
)

BUSINESS_KEY_AUDIT_SQL = union_all(
    f"""SELECT '{sheet.name}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
               coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows, count(key) AS distinct_keys,
               count(key) FILTER (copies > 1) AS repeated_keys, count(key) FILTER (versions > 1) AS conflicting_keys,
               null_key_rows = 0 AND repeated_keys = 0 AS passes
        FROM (SELECT {sheet.key if sheet.key.startswith("bk_") else as_id(sheet.key)} AS key, count(*) AS copies,
                     count(DISTINCT [{", ".join(name for name in sheet.columns if name != sheet.key)}]) AS versions
              FROM {sheet.name} GROUP BY 1)"""
    for sheet in KEYED_SHEETS
)

COLUMN_LENGTH_AUDIT_SQL = union_all(
    f"""SELECT '{sheet.name}' AS table_name, '{column}' AS column_name, {width} AS max_allowed,
               max(length({column}))::INT AS longest, count(*) FILTER (length({column}) > {width}) AS violations,
               min(row_no) FILTER (length({column}) > {width}) AS first_row_no
        FROM {sheet.name}"""
    for sheet, widths in COLUMN_WIDTHS.items()
    for column, width in widths.items()
)

RESERVATION_DUPLICATES_SQL = f"""
WITH ranked AS (
    SELECT row_no, id, row_number() OVER versions AS place, first(row_no) OVER versions AS kept_row_no,
           cells IS DISTINCT FROM first(cells) OVER versions AS differs
    FROM (SELECT row_no, {as_id("id_reservation")} AS id,
                 [id_service, id_event, reservation_date, status, final_price] AS cells
          FROM stg_reservation)
    WHERE id IS NOT NULL WINDOW versions AS (PARTITION BY id ORDER BY row_no))
SELECT row_no, id AS id_reservation, kept_row_no, count(*) AS removed_copies, differs
FROM ranked WHERE place > 1 GROUP BY ALL
"""

BENEFICIARY_DEDUP_IGNORE_CASE_SQL = f"""{ENTITIES_CTE}
SELECT lower(email) AS email_key, min(row_no) AS row_no, arg_min(id_beneficiary, row_no) AS id_beneficiary,
       arg_min(email, row_no) AS email, count(*) AS source_rows, count(DISTINCT id_beneficiary) AS distinct_ids
FROM beneficiary_rows WHERE id_beneficiary IS NOT NULL AND NOT {blank("email")} GROUP BY 1
"""

MEASURE_SUMMARY_SQL = ENTITIES_CTE + union_all(
    f"""SELECT '{measure}' AS measure, count(x) AS value_count, count(*) - count(x) AS missing_count,
               count(DISTINCT x) AS distinct_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
               max(x) AS maximum
        FROM (SELECT {measure}::DOUBLE AS x FROM {entity})"""
    for measure, entity in (
        ("final_price", "reservation"),
        ("budget", "event"),
        ("price", "service"),
        ("rating", "evaluation"),
    )
)

# Exact reference results for the two approximate jobs.
PROVIDER_PRICES_SQL = f"""{ENTITIES_CTE}
SELECT id_provider, list(final_price ORDER BY final_price) AS prices FROM reservation JOIN service USING (id_service)
WHERE id_provider IS NOT NULL AND final_price IS NOT NULL GROUP BY id_provider
"""

MONTHLY_REACH_SQL = f"""{ENTITIES_CTE}
SELECT coalesce(m, 'ALL') AS month, count(*) AS reservations, count(DISTINCT id_service) AS services,
       count(DISTINCT id_event) AS events, count(DISTINCT id_beneficiary) AS beneficiaries
FROM (SELECT *, strftime(ds, '%Y-%m') AS m FROM reservation WHERE ds IS NOT NULL)
LEFT JOIN event USING (id_event) GROUP BY ROLLUP (m)
"""
