"""DuckDB SQL for the typed sheets, entities and main fact table, shared by each package's ``sql`` module.

This is an independent reference implementation that the tests compare results against. No job runs it.
"""

from collections.abc import Iterable


def trimmed(cell: str) -> str:
    """Return SQL that strips leading and trailing whitespace and control characters."""
    return rf"regexp_replace({cell}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def blank(cell: str) -> str:
    """Return SQL that checks whether the cell is null or empty after trimming."""
    return f"coalesce({trimmed(cell)} = '', true)"


def unless_blank(cell: str, default: str = "NULL") -> str:
    """Return SQL that replaces a blank cell with ``default``."""
    return f"CASE WHEN {blank(cell)} THEN {default} ELSE {cell} END"


def label(cell: str) -> str:
    """Return SQL that trims and lowercases the cell, yielding null if it is blank."""
    return f"nullif(lower({trimmed(cell)}), '')"


def _read(cell: str, pattern: str, data_type: str) -> str:
    text = trimmed(cell)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def as_id(cell: str) -> str:
    """Return SQL that parses the cell as an ID."""
    return _read(cell, "[0-9]{1,18}", "BIGINT")


def as_count(cell: str) -> str:
    """Return SQL that parses the cell as an integer count."""
    return _read(cell, "-?[0-9]{1,9}", "INT")


def as_number(cell: str) -> str:
    """Return SQL that parses the cell as a decimal."""
    return _read(cell, "-?[0-9]{1,10}([.][0-9]{1,2})?", "DECIMAL(12,2)")


def as_iso_date(cell: str) -> str:
    """Return SQL that parses the cell as an ISO date."""
    return _read(cell, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def as_iso_time(cell: str) -> str:
    """Return SQL that parses the cell as an ISO timestamp."""
    return _read(
        cell,
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}",
        "TIMESTAMP",
    )


def as_stamp(cell: str) -> str:
    """Return SQL that parses a timestamp like ``Mon Jan 06 14:30:00 CET 2025``, ignoring the time zone."""
    text = trimmed(cell)
    pattern = "[A-Za-z]{3} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ [0-9]{4}"
    local_timestamp = (
        f"try_strptime(substr({text}, 5, 16) || right({text}, 4), '%b %d %H:%M:%S %Y')"
    )
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {local_timestamp} END"
    )


def calendar_day(timestamp: str) -> str:
    """Return SQL that casts a timestamp to a date, yielding null outside the calendar range."""
    return f"CASE WHEN year({timestamp}) BETWEEN 2022 AND 2026 THEN ({timestamp})::DATE END"


def date_key(day: str) -> str:
    """Return SQL that converts a date to an integer yyyymmdd key."""
    return f"strftime({day}, '%Y%m%d')::INT"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two counts as a percentage, rounded half up to two decimals."""
    return f"(((20000 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0)))::BIGINT * 0.01)::DECIMAL(5,2)"


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, yielding null where it is undefined."""
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN corr({x}, {y}) END"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def qualify_first_per_key(key: str) -> str:
    """Return a QUALIFY clause that keeps the first row for each non-null key."""
    return f"QUALIFY {key} IS NOT NULL AND row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1"


def qualify_last_per_key(key: str) -> str:
    """Return a QUALIFY clause that keeps the last row for each non-null key."""
    return f"QUALIFY {key} IS NOT NULL AND row_number() OVER (PARTITION BY {key} ORDER BY row_no DESC) = 1"


def _surrogate_keys_sql(relation: str, business_key: str, surrogate_key: str) -> str:
    return (
        f"SELECT {business_key}, row_number() OVER (ORDER BY min(row_no)) AS {surrogate_key} "
        f"FROM {relation} WHERE {business_key} IS NOT NULL GROUP BY {business_key}"
    )


ENTITIES_CTE = f"""
WITH reservation_rows AS (
    SELECT *, {calendar_day("reservation_date")} AS ds,
           CASE WHEN cancelled THEN 0 ELSE coalesce(final_price, 0) END AS revenue
    FROM (SELECT row_no, drop_date, {as_id("id_reservation")} AS id_reservation, {as_id("id_service")} AS id_service,
                 {as_id("id_event")} AS id_event, {as_stamp("reservation_date")} AS reservation_date,
                 {as_number("final_price")} AS final_price, status,
                 coalesce(lower(status) = 'cancelled', false) AS cancelled
          FROM stg_reservation)),
event_rows AS (
    SELECT row_no, drop_date, {as_id("id_event")} AS id_event, title, {as_stamp("event_date")} AS event_date,
           {as_number("budget")} AS budget, type, {as_id("id_beneficiary")} AS id_beneficiary
    FROM stg_event),
service_rows AS (
    SELECT row_no, {as_id("id_service")} AS id_service, {as_number("price")} AS price, description,
           {as_id("id_provider")} AS id_provider, id_subcategory, title
    FROM stg_service),
provider_rows AS (SELECT * REPLACE ({as_id("id_provider")} AS id_provider) FROM stg_provider),
beneficiary_rows AS (SELECT * REPLACE ({as_id("id_beneficiary")} AS id_beneficiary) FROM stg_beneficiary),
evaluation_rows AS (
    SELECT row_no, {as_id("id_evaluation")} AS id_evaluation, {as_id("id_reservation")} AS id_reservation,
           {as_count("rating")} AS rating, comment
    FROM stg_evaluation),
complaint_rows AS (
    SELECT * REPLACE ({as_id("id_complaint")} AS id_complaint, {as_id("id_beneficiary")} AS id_beneficiary,
                      {as_id("id_provider")} AS id_provider)
    FROM stg_complaint),
category_rows AS (
    SELECT row_no, cells[1] AS id_category, cells[2] AS category_name FROM stg_workbook WHERE sheet = 'category'),
subcategory_rows AS (
    SELECT row_no, cells[1] AS id_subcategory, cells[2] AS name FROM stg_workbook WHERE sheet = 'subcategory'),
bridge_rows AS (
    SELECT row_no, cells[1] AS id_category, cells[2] AS id_subcategory
    FROM stg_workbook WHERE sheet = 'category_service'),
season_rows AS (
    SELECT row_no, cells[1] AS id_season, {as_iso_date("cells[2]")} AS event_date, cells[3] AS season,
           cells[4] AS weather_description
    FROM stg_workbook WHERE starts_with(sheet, 'season_')),
location_rows AS (
    SELECT row_no, cells[1] AS postal_code, cells[2] AS venue, cells[3] AS city, cells[4] AS address,
           cells[5] AS country
    FROM stg_workbook WHERE sheet = 'location'),
reservation AS (FROM reservation_rows {qualify_first_per_key("id_reservation")}),
event AS (SELECT *, {calendar_day("event_date")} AS event_day FROM event_rows {qualify_last_per_key("id_event")}),
service AS (FROM service_rows {qualify_last_per_key("id_service")}),
provider AS (FROM provider_rows {qualify_last_per_key("id_provider")}),
beneficiary AS (FROM beneficiary_rows {qualify_last_per_key("id_beneficiary")}),
evaluation AS (FROM evaluation_rows {qualify_last_per_key("id_evaluation")}),
complaint AS (FROM complaint_rows {qualify_first_per_key("id_complaint")}),
review AS (FROM stg_review {qualify_first_per_key("bk_comment")}),
competitor AS (FROM stg_competitor {qualify_first_per_key("bk_competitor")}),
category AS (FROM category_rows {qualify_first_per_key("lower(id_category)")}),
category_link AS (
    SELECT link.*, subcategory.name AS subcategory_name
    FROM (FROM bridge_rows WHERE id_category IS NOT NULL AND id_subcategory IS NOT NULL
          {qualify_first_per_key("[lower(id_category), lower(id_subcategory)]")}) link
    LEFT JOIN (FROM subcategory_rows {qualify_first_per_key("lower(id_subcategory)")}) subcategory USING (id_subcategory)),
service_category AS (
    SELECT id_service, id_category, category_name
    FROM service JOIN (FROM bridge_rows {qualify_last_per_key("id_subcategory")}) USING (id_subcategory)
    JOIN category USING (id_category)),
last_evaluation AS (FROM evaluation_rows WHERE id_evaluation IS NOT NULL {qualify_last_per_key("id_reservation")}),
last_complaint AS (FROM complaint_rows WHERE id_complaint IS NOT NULL {qualify_last_per_key("id_beneficiary")}),
traffic AS (
    FROM (SELECT row_no, {calendar_day(as_stamp("date"))} AS ds, coalesce({as_count("visitors")}, 0) AS visitors,
                 coalesce({as_count("reservations")}, 0) AS reservations
          FROM stg_visitors)
    {qualify_last_per_key("ds")}),
marketing AS (
    SELECT {as_iso_date(trimmed("month") + " || '-01'")} AS month,
           max(coalesce({as_number("marketing_spend")}, 0)) AS marketing_spend,
           max(coalesce({as_count("new_beneficiaries")}, 0)) AS new_beneficiaries
    FROM stg_marketing_spend GROUP BY 1)
"""

STAR_SCHEMA_CTE = f"""{ENTITIES_CTE},
reservation_key AS ({_surrogate_keys_sql("(FROM reservation WHERE status IS NOT NULL)", "id_reservation", "reservation_sk")}),
service_key AS ({_surrogate_keys_sql("service_rows", "id_service", "service_sk")}),
event_key AS ({_surrogate_keys_sql("event_rows", "id_event", "event_sk")}),
provider_key AS ({_surrogate_keys_sql("provider_rows", "id_provider", "provider_sk")}),
category_key AS ({_surrogate_keys_sql("category", "id_category", "category_sk")}),
evaluation_key AS ({_surrogate_keys_sql("evaluation_rows", "id_evaluation", "evaluation_sk")}),
beneficiary_key AS ({_surrogate_keys_sql("beneficiary_rows", "id_beneficiary", "beneficiary_sk")}),
complaint_key AS ({_surrogate_keys_sql("complaint_rows", "id_complaint", "complaint_sk")}),
season_key AS ({_surrogate_keys_sql("season_rows", "id_season", "season_sk")}),
location_key AS ({_surrogate_keys_sql("location_rows", "postal_code", "location_sk")}),
review_key AS ({_surrogate_keys_sql("review", "bk_comment", "review_sk")}),
competitor_key AS ({_surrogate_keys_sql("competitor", "bk_competitor", "competitor_sk")}),
season AS (FROM (FROM season_rows {qualify_last_per_key("id_season")}) JOIN season_key USING (id_season)),
location AS (FROM (FROM location_rows {qualify_last_per_key("postal_code")}) JOIN location_key USING (postal_code)),
resolved AS (
    SELECT r.row_no, r.id_reservation, r.id_service, r.id_event, r.ds, e.event_day, e.event_date, s.id_provider,
           sc.id_category, sc.category_name, reservation_sk, service_sk, event_sk, provider_sk, category_sk,
           evaluation_sk, beneficiary_sk, complaint_sk,
           {date_key("r.ds")} AS reservation_date_fk, {date_key("e.event_day")} AS event_date_fk,
           coalesce(r.final_price, 0) AS final_price,
           CASE WHEN service_sk IS NOT NULL THEN coalesce(s.price, 0) END AS price,
           CASE WHEN event_sk IS NOT NULL THEN coalesce(e.budget, 0) END AS budget, m.marketing_spend,
           CASE WHEN evaluation_sk IS NOT NULL THEN coalesce(v.rating, 0) END AS rating,
           t.visitors, t.reservations, m.new_beneficiaries
    FROM (SELECT DISTINCT * FROM reservation_rows) r
    LEFT JOIN reservation_key rk ON rk.id_reservation = r.id_reservation
    LEFT JOIN service s ON s.id_service = r.id_service
    LEFT JOIN service_key sk ON sk.id_service = s.id_service
    LEFT JOIN provider_key pk ON pk.id_provider = s.id_provider
    LEFT JOIN service_category sc ON sc.id_service = s.id_service
    LEFT JOIN category_key ck ON ck.id_category = sc.id_category
    LEFT JOIN event e ON e.id_event = r.id_event
    LEFT JOIN event_key ek ON ek.id_event = e.id_event
    LEFT JOIN beneficiary_key bk ON bk.id_beneficiary = e.id_beneficiary
    LEFT JOIN last_complaint c ON c.id_beneficiary = bk.id_beneficiary
    LEFT JOIN complaint_key ok ON ok.id_complaint = c.id_complaint
    LEFT JOIN last_evaluation v ON v.id_reservation = r.id_reservation
    LEFT JOIN evaluation_key vk ON vk.id_evaluation = v.id_evaluation
    LEFT JOIN traffic t ON t.ds = e.event_day
    LEFT JOIN marketing m ON m.month = date_trunc('month', r.ds)),
judged AS (
    SELECT *, CASE WHEN reservation_sk IS NULL THEN 'reservation' WHEN service_sk IS NULL THEN 'service'
                   WHEN event_sk IS NULL THEN 'event' WHEN provider_sk IS NULL THEN 'provider'
                   WHEN evaluation_sk IS NULL THEN 'evaluation' WHEN beneficiary_sk IS NULL THEN 'beneficiary'
                   WHEN complaint_sk IS NULL THEN 'complaint' WHEN ds IS NULL THEN 'reservation_date'
                   WHEN event_day IS NULL THEN 'event_date' WHEN visitors IS NULL THEN 'visitors'
                   WHEN marketing_spend IS NULL THEN 'marketing' ELSE 'loaded' END AS outcome
    FROM resolved),
fact AS (
    SELECT * EXCLUDE (row_no, final_price), max(final_price) AS final_price
    FROM judged WHERE outcome = 'loaded' GROUP BY ALL)
"""
