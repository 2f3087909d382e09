"""DuckDB reference queries for the expected results of the staging jobs."""

from fetemart.functions import parsing
from fetemart.plans.sql import (
    ENTITIES_CTE,
    as_count,
    as_id,
    as_iso_date,
    as_number,
    as_stamp,
    blank,
    trimmed,
    union_all,
)
from fetemart.plans.staging.loads import DAILY_SHEETS, FULL_REFRESH_SHEETS
from fetemart.plans.staging.strict import MANDATORY_COLUMNS
from fetemart.sources.schemas import FACT_SHEETS, WORKBOOK_SHEETS, Sheet

STAGING_FULL_REFRESH_SQL = union_all(
    f"""SELECT '{sheet.name}' AS table_name, '{column}' AS column_name, count(*) AS stored_rows,
               count({column}) AS filled_cells, coalesce(sum(length({column})), 0)::BIGINT AS characters
        FROM {sheet.name}"""
    for sheet in FULL_REFRESH_SHEETS
    for column in sheet.columns
)

STAGING_APPEND_DROPS_SQL = union_all(
    f"""SELECT '{sheet.name}' AS table_name, drop_date, if(drop_date < DATE '2025-01-01', 1, 2) AS load_run,
               count(DISTINCT row_no) AS stored_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
        FROM {sheet.name} GROUP BY drop_date"""
    for sheet in DAILY_SHEETS
)

STAGING_WORKBOOK_SPLIT_SQL = union_all(
    f"""SELECT '{sheet.name}' AS table_name, row_no, '{column}' AS column_name, cells[{position}] AS value
        FROM stg_workbook WHERE if('{sheet.name}' = 'season', starts_with(sheet, 'season_'), sheet = '{sheet.name}')"""
    for sheet in WORKBOOK_SHEETS
    for position, column in enumerate(sheet.columns, 1)
)

COMPETITOR_DATABASE_LOAD_SQL = """
SELECT DISTINCT row_no, brand_name, rating_stars, brand_description, value_money, starting_price, functionality,
       top_features, rating_top_feat, top_features_2, rating_top_feat_2, top_features_3, rating_top_feat_3
FROM stg_competitor
"""

SERVICE_DELIMITED_HANDOFF_SQL = """
SELECT row_no, nullif(id_service, '') AS id_service, nullif(description, '') AS description, nullif(title, '') AS title
FROM stg_service WHERE concat(id_service, description, title) <> ''
"""

RESERVATION_REJECT_SPLIT_SQL = f"""{ENTITIES_CTE},
vetted AS (
    SELECT DISTINCT row_no, id_reservation, id_service, id_event, reservation_date, final_price, status,
           CASE WHEN id_reservation IS NULL THEN 'id_reservation' WHEN id_service IS NULL THEN 'id_service'
                WHEN id_event IS NULL THEN 'id_event' WHEN reservation_date IS NULL THEN 'reservation_date'
                WHEN final_price IS NULL THEN 'final_price' WHEN status IS NULL THEN 'status' END AS error_code
    FROM reservation_rows),
cell AS (UNPIVOT (SELECT DISTINCT * EXCLUDE (drop_date) FROM stg_reservation)
         ON COLUMNS(* EXCLUDE (row_no)) INTO NAME error_code VALUE text)
SELECT vetted.*, error_code || if({blank("text")}, ' is missing', ' is unreadable: ' || text) AS error_message
FROM vetted LEFT JOIN cell USING (row_no, error_code)
"""

RESERVATION_STATUS_PROFILE_SQL = f"""{ENTITIES_CTE}
SELECT nullif(status, '') AS status, count(*) AS reservations, count(*) - count(s.id_service) AS no_service,
       count(*) - count(price) AS null_price, count(*) - count(nullif(title, '')) AS null_title
FROM reservation r LEFT JOIN service s ON r.id_service = s.id_service GROUP BY 1
"""

_SQL_PARSERS = {
    parsing.parse_id: as_id,
    parsing.parse_count: as_count,
    parsing.parse_number: as_number,
    parsing.parse_stamp: as_stamp,
    parsing.parse_month: lambda cell: as_iso_date(f"{trimmed(cell)} || '-01'"),
}


def _strict_load_sql(sheet: Sheet) -> str:
    column_parsers = {
        name: _SQL_PARSERS[parser]
        for name, parser in sheet.columns.items()
        if parser in _SQL_PARSERS
    }
    error_cases = " ".join(
        f"WHEN {sql_parser(name)} IS NULL AND ({name in MANDATORY_COLUMNS.get(sheet, ())} OR NOT {blank(name)}) "
        f"THEN {{'row_no': row_no, 'name': '{name}', 'cell': {name}}}"
        for name, sql_parser in column_parsers.items()
    )
    numeric_exprs = [
        f"coalesce({sql_parser(name)}, 0)"
        for name, sql_parser in column_parsers.items()
        if sql_parser in (as_count, as_number)
    ]
    return f"""
SELECT '{sheet.name}' AS table_name, load_run, if(load_run = 1, good, offered) AS offered_rows,
       if(load_run = 2 AND good < offered, 'stopped', 'loaded') AS outcome,
       if(load_run = 2, fault.row_no, NULL) AS bad_row_no, if(load_run = 2, fault.name, NULL) AS bad_column,
       if(load_run = 2, fault.cell, NULL) AS bad_value, good AS stored_rows, total::DECIMAL(22,2) AS control_total
FROM (VALUES (1), (2)) runs(load_run), (
    SELECT count(*) AS offered, count(*) - count(fault) AS good, min(fault) AS fault,
           coalesce(sum({" + ".join(["0", *numeric_exprs])}) FILTER (fault IS NULL), 0) AS total
    FROM (SELECT DISTINCT *, CASE {error_cases} END AS fault FROM {sheet.name}))"""


STAGING_STRICT_LOAD_SQL = union_all(map(_strict_load_sql, FACT_SHEETS))
