"""DuckDB reference queries for the output of each streaming job once all input is processed."""

from fetemart.plans.quality.sql import completeness, validity
from fetemart.plans.sql import ENTITIES_CTE, qualify_last_per_key
from fetemart.plans.warehouse.sql import PERSONAL_DETAILS
from fetemart.sources.schemas import EVENT

STREAM_RESERVATION_STAGING_SQL = f"""{ENTITIES_CTE}
SELECT drop_date, count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       coalesce(sum(final_price) FILTER (accepted), 0)::DECIMAL(22,2) AS accepted_value
FROM (SELECT DISTINCT *, id_reservation IS NOT NULL AND id_service IS NOT NULL AND id_event IS NOT NULL
             AND reservation_date IS NOT NULL AND final_price IS NOT NULL AND status IS NOT NULL AS accepted
      FROM reservation_rows)
GROUP BY drop_date
"""

# Surrogate keys are omitted because their order depends on the batch boundaries.
CURRENT_BENEFICIARIES_SQL = f"""{ENTITIES_CTE}
SELECT id_beneficiary, row_no AS last_row_no, {PERSONAL_DETAILS} FROM beneficiary
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT drop_date, count(*) AS total_rows, {completeness(EVENT)} AS completeness, {validity(EVENT)} AS validity,
       completeness < 95 OR validity < 95 AS alert
FROM stg_event GROUP BY drop_date
"""

STREAM_RESERVATION_RATINGS_SQL = f"""{ENTITIES_CTE}
SELECT id_reservation, id_service, status, final_price, id_evaluation,
       if(id_evaluation IS NULL, NULL, coalesce(rating, 0)) AS rating
FROM reservation LEFT JOIN last_evaluation USING (id_reservation)
"""

STREAM_DAILY_DEMAND_SQL = f"""{ENTITIES_CTE}
SELECT ds, coalesce(id_category, 'Unknown') AS id_category, count(*) AS reservations,
       coalesce(sum(final_price), 0)::DECIMAL(22,2) AS booked_value
FROM reservation LEFT JOIN service_category USING (id_service) WHERE ds IS NOT NULL GROUP BY 1, 2
"""

STREAM_CANCELLATION_ALERTS_SQL = f"""{ENTITIES_CTE}
FROM (SELECT id_provider, date_trunc('month', ds)::DATE AS month, count(*) AS reservations,
             count(*) FILTER (r.cancelled) AS cancelled, avg(r.cancelled::INT) AS cancellation_rate
      FROM (FROM reservation_rows {qualify_last_per_key("id_reservation")}) r JOIN service USING (id_service)
      WHERE id_provider IS NOT NULL AND ds IS NOT NULL GROUP BY 1, 2)
WHERE 10 * cancelled > reservations
"""
