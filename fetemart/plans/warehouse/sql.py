"""DuckDB SQL equivalents of the warehouse jobs."""

from fetemart.plans.sql import (
    STAR_SCHEMA_CTE,
    as_id,
    as_number,
    date_key,
    qualify_first_per_key,
    qualify_last_per_key,
    trimmed,
    union_all,
    unless_blank,
)
from fetemart.sources.schemas import EXPORTED_SHEETS

DIM_DATE_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT {date_key("d")} AS date_id, strftime(d, '%Y-%m-%d %H:%M:%S') AS date_text, strftime(d, '%Y-%m') AS month,
       year(d)::INT AS year, quarter(d)::INT AS quarter, if(month(d) <= 6, 1, 2) AS semester, dayname(d) AS day_name,
       (SELECT count(*) FROM reservation WHERE ds = d) AS reservations_made,
       (SELECT count(*) FROM event WHERE event_day = d) AS events_held
FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(d)
"""

PERSONAL_DETAILS = ", ".join(
    f"""{unless_blank(name, "'Unknown'")} AS {name}"""
    for name in ("first_name", "last_name", "email", "phone")
)

DIM_BENEFICIARY_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT beneficiary_sk, id_beneficiary, {PERSONAL_DETAILS} FROM beneficiary JOIN beneficiary_key USING (id_beneficiary)
"""

DIM_PROVIDER_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT provider_sk, id_provider, name, service_type, coalesce(email, 'unknown') AS email, phone, city
FROM provider JOIN provider_key USING (id_provider)
"""

# The service dimension without its predicted titles.
GIVEN_SERVICES_SQL = f"""{STAR_SCHEMA_CTE}
SELECT service_sk, id_service, service.description, {unless_blank("earliest.title")} AS given_title
FROM service JOIN service_key USING (id_service)
JOIN (FROM service_rows {qualify_first_per_key("id_service")}) earliest USING (id_service)
"""

DIM_CATEGORY_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT category_sk, id_category, category_name, subcategory_name
FROM category JOIN category_key USING (id_category)
LEFT JOIN (FROM category_link {qualify_last_per_key("id_category")}) USING (id_category)
"""

DIM_EVENT_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT event_sk, id_event, title, event_date, type FROM event JOIN event_key USING (id_event)
"""

DIM_RESERVATION_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT reservation_sk, id_reservation, status FROM reservation JOIN reservation_key USING (id_reservation)
"""

DIM_EVALUATION_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT evaluation_sk, id_evaluation, comment FROM evaluation JOIN evaluation_key USING (id_evaluation)
"""

DIM_COMPLAINT_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT complaint_sk, id_complaint, coalesce(subject, 'unknown') AS subject, description, status
FROM complaint JOIN complaint_key USING (id_complaint)
"""

DIM_COMPETITOR_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT competitor_sk, bk_competitor, brand_name, top_features, brand_description
FROM competitor JOIN competitor_key USING (bk_competitor)
"""

DIM_REVIEW_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
SELECT review_sk, bk_comment, username, coalesce(replace(title, '"', ''), 'Unknown') AS title,
       {unless_blank("description", "'Unknown'")} AS description
FROM review JOIN review_key USING (bk_comment)
"""

DIM_SEASON_LOAD_SQL = f"{STAR_SCHEMA_CTE} SELECT season_sk, id_season, event_date, season, weather_description FROM season"

DIM_LOCATION_LOAD_SQL = f"{STAR_SCHEMA_CTE} SELECT location_sk, postal_code, venue, city, address, country FROM location"

DIM_EVENT_INCREMENTAL_UPSERT_SQL = f"""{STAR_SCHEMA_CTE},
loads AS (SELECT *, drop_date >= DATE '2025-01-01' AS is_late FROM event_rows WHERE id_event IS NOT NULL),
versions AS (
    SELECT id_event, is_late, min(row_no) AS first_row, arg_max(struct_pack(title, event_date, type), row_no) AS held
    FROM loads GROUP BY ALL),
merged AS (
    SELECT row_number() OVER (ORDER BY early.first_row NULLS LAST, late.first_row) AS event_sk, id_event,
           coalesce(late.held, early.held) AS held,
           CASE WHEN early.first_row IS NULL THEN 'inserted'
                WHEN late.first_row IS NOT NULL AND late.held IS DISTINCT FROM early.held THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM (FROM versions WHERE NOT is_late) early FULL JOIN (FROM versions WHERE is_late) late USING (id_event))
SELECT event_sk, id_event, held.title, held.event_date, held.type, change FROM merged
"""

_MEASURE_COLUMNS = "final_price, price, budget, marketing_spend, rating, visitors, reservations, new_beneficiaries"
_SURROGATE_KEY_COLUMNS = "reservation_sk, service_sk, event_sk, provider_sk, category_sk, evaluation_sk, beneficiary_sk, complaint_sk"
_FACT_COLUMNS = f"id_reservation, {_SURROGATE_KEY_COLUMNS}, reservation_date_fk, event_date_fk, {_MEASURE_COLUMNS}"
_DEDUP_FILTER = (
    "reservation_sk IS NOT NULL AND row_no IN (SELECT row_no FROM reservation)"
)
_SEASON_KEY_LOOKUP = "(SELECT max(season_sk) FROM season WHERE season.event_date = resolved.event_date::DATE)"

FACT_LOAD_STRICT_SQL = f"{STAR_SCHEMA_CTE} SELECT {_FACT_COLUMNS} FROM fact"

FACT_LOAD_LENIENT_SQL = (
    f"{STAR_SCHEMA_CTE} SELECT {_FACT_COLUMNS} FROM resolved WHERE {_DEDUP_FILTER}"
)

FACT_KEYS_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
FROM (SELECT row_no, reservation_sk, service_sk, event_sk FROM resolved) WHERE COLUMNS(*) IS NOT NULL
"""

FACT_SEASON_LOAD_SQL = f"""{STAR_SCHEMA_CTE}
FROM (SELECT row_no, reservation_sk, service_sk, event_sk, provider_sk, beneficiary_sk,
             {_SEASON_KEY_LOOKUP} AS season_sk, reservation_date_fk AS date_id, price, budget, final_price
      FROM resolved)
WHERE COLUMNS(*) IS NOT NULL
"""

_POSTAL_CODE = f"ltrim(nullif({trimmed('postal_code')}, ''), '0')"

FACT_REVENUES_LOAD_SQL = f"""{STAR_SCHEMA_CTE},
venue AS (
    FROM (SELECT row_no, {as_id("id_event")} AS id_event, {_POSTAL_CODE} AS code FROM stg_event_venue)
    {qualify_last_per_key("id_event")})
SELECT 'reservation' AS grain, {_SURROGATE_KEY_COLUMNS},
       (SELECT min(location_sk) FROM venue JOIN location ON code = {_POSTAL_CODE}
        WHERE venue.id_event = resolved.id_event AND event_sk IS NOT NULL) AS location_sk,
       {_SEASON_KEY_LOOKUP} AS season_sk, event_date_fk, reservation_date_fk,
       if(visitors IS NULL, NULL, event_date_fk) AS visitor_date_fk,
       if(marketing_spend IS NULL, NULL, reservation_date_fk // 100 * 100 + 1) AS marketing_spend_date_fk,
       price, budget, final_price, marketing_spend, new_beneficiaries, reservations AS site_reservations, visitors,
       rating::DECIMAL(12,2) AS evaluation_rating
FROM resolved WHERE {_DEDUP_FILTER}
UNION ALL BY NAME
SELECT 'review' AS grain, review_sk, {as_number("rating")} AS review_rating
FROM review JOIN review_key USING (bk_comment)
UNION ALL BY NAME
SELECT 'competitor' AS grain, competitor_sk, {as_number("starting_price")} AS competitor_starting_price,
       {as_number("rating_stars")} AS competitor_rating_stars, {as_number("value_money")} AS competitor_value_money,
       {as_number("functionality")} AS competitor_functionality
FROM competitor JOIN competitor_key USING (bk_competitor)
"""

_INITIAL_LOAD_CTES = ", ".join(
    f"{sheet.name} AS (FROM {sheet.name} WHERE drop_date < DATE '2025-01-01')"
    for sheet in EXPORTED_SHEETS
)
_FACT_VALUES = f"""{STAR_SCHEMA_CTE}
SELECT id_reservation, id_service, id_event, reservation_date_fk, struct_pack(event_date_fk, {_MEASURE_COLUMNS}) AS held
FROM fact
"""

FACT_INCREMENTAL_MERGE_SQL = f"""
SELECT id_reservation, id_service, id_event, reservation_date_fk,
       CASE WHEN early.held IS NULL THEN 'inserted' WHEN late.held IS NULL THEN 'deleted'
            WHEN early.held <> late.held THEN 'updated' ELSE 'kept' END AS change,
       late.held.event_date_fk, late.held.final_price, late.held.price, late.held.budget, late.held.rating
FROM (WITH {_INITIAL_LOAD_CTES} FROM ({_FACT_VALUES})) early
FULL JOIN ({_FACT_VALUES}) late USING (id_reservation, id_service, id_event, reservation_date_fk)
"""

FACT_LOOKUP_LOSSES_SQL = f"""{STAR_SCHEMA_CTE}
SELECT outcome, count(*) AS source_rows, count(*) / sum(count(*)) OVER () AS share,
       sum(final_price)::DECIMAL(22,2) AS final_price_sum
FROM judged GROUP BY outcome
"""

_SURROGATE_KEY_TABLES = (
    "beneficiary provider service category event reservation evaluation complaint competitor review season location"
).split()

WAREHOUSE_FULL_RUN_SQL = STAR_SCHEMA_CTE + union_all(
    [
        "SELECT 'fact' AS table_name, count(*) AS stored_rows, max(reservation_sk) AS max_key FROM fact",
        "SELECT 'dim_date', 1826, 20261231",
        *(
            f"SELECT 'dim_{name}', count(*), max({name}_sk) FROM {name}_key"
            for name in _SURROGATE_KEY_TABLES
        ),
    ]
)
