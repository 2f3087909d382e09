"""DuckDB reference queries for the business reports."""

from fetemart.plans.marts.market import FEATURE_RATINGS
from fetemart.plans.sql import (
    ENTITIES_CTE,
    STAR_SCHEMA_CTE,
    as_iso_date,
    as_iso_time,
    as_number,
    calendar_day,
    qualify_first_per_key,
    label,
    qualify_last_per_key,
    union_all,
    unless_blank,
)
from fetemart.plans.warehouse.sql import FACT_SEASON_LOAD_SQL

PROVIDER_SCORECARD_SQL = f"""{ENTITIES_CTE},
booked AS (FROM reservation JOIN service USING (id_service)),
rated AS (SELECT id_provider, rating FROM booked JOIN evaluation USING (id_reservation))
SELECT id_provider, name, city,
       (SELECT count(*) FROM service WHERE id_provider = p.id_provider) AS services,
       (SELECT count(*) FROM booked WHERE id_provider = p.id_provider) AS reservations,
       (SELECT count(*) FROM booked WHERE id_provider = p.id_provider AND cancelled) AS cancelled,
       coalesce((SELECT avg(cancelled::INT) FROM booked WHERE id_provider = p.id_provider), 0) AS cancellation_rate,
       coalesce((SELECT sum(revenue) FROM booked WHERE id_provider = p.id_provider), 0)::DECIMAL(22,2) AS revenue,
       (SELECT count(rating) FROM rated WHERE id_provider = p.id_provider) AS ratings,
       (SELECT avg(rating) FROM rated WHERE id_provider = p.id_provider) AS avg_rating,
       (SELECT count(*) FROM complaint WHERE id_provider = p.id_provider) AS complaints
FROM provider p
"""

BUDGET_BY_EVENT_TYPE_SQL = f"""{ENTITIES_CTE}
SELECT coalesce({label("type")}, 'unknown') AS event_type, count(*) AS events,
       count(DISTINCT id_beneficiary) AS beneficiaries, count(budget) AS budgeted_events, avg(budget) AS avg_budget,
       median(budget::DOUBLE) AS median_budget, coalesce(sum(spend), 0)::DECIMAL(22,2) AS total_spend,
       count(*) FILTER (coalesce(spend, 0) > budget) AS over_budget_events
FROM event LEFT JOIN (SELECT id_event, sum(revenue) AS spend FROM reservation GROUP BY id_event) USING (id_event)
GROUP BY 1
"""

BENEFICIARY_PREFERENCES_SQL = f"""{ENTITIES_CTE},
planned AS (SELECT id_beneficiary AS id, budget, {label("type")} AS kind FROM event),
booked AS (
    SELECT id_beneficiary AS id, revenue, id_category
    FROM reservation JOIN event USING (id_event) LEFT JOIN service_category USING (id_service))
SELECT id_beneficiary, (SELECT count(*) FROM planned WHERE id = id_beneficiary) AS events,
       coalesce((SELECT sum(budget) FROM planned WHERE id = id_beneficiary), 0)::DECIMAL(22,2) AS total_budget,
       (SELECT kind FROM planned WHERE id = id_beneficiary GROUP BY kind ORDER BY count(kind) DESC, kind LIMIT 1)
           AS favourite_type,
       (SELECT count(*) FROM booked WHERE id = id_beneficiary) AS reservations,
       coalesce((SELECT sum(revenue) FROM booked WHERE id = id_beneficiary), 0)::DECIMAL(22,2) AS total_spend,
       (SELECT id_category FROM booked WHERE id = id_beneficiary GROUP BY id_category
        ORDER BY count(id_category) DESC, id_category LIMIT 1) AS favourite_category
FROM beneficiary
"""

MARKET_TREND_MONTHLY_SQL = f"""{ENTITIES_CTE},
booked AS (
    SELECT id_category, date_trunc('month', ds)::DATE AS month, revenue
    FROM reservation JOIN service_category USING (id_service) WHERE ds IS NOT NULL),
grid AS (
    FROM (SELECT DISTINCT id_category FROM booked),
         (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM booked)),
dense AS (
    SELECT id_category, month, count(revenue) AS reservations, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
    FROM grid LEFT JOIN booked USING (id_category, month) GROUP BY id_category, month)
SELECT *, coalesce(reservations / nullif(sum(reservations) OVER (PARTITION BY month), 0), 0) AS share,
       reservations / nullif(lag(reservations, 1) OVER months, 0) - 1 AS month_growth,
       reservations / nullif(lag(reservations, 12) OVER months, 0) - 1 AS year_growth
FROM dense WINDOW months AS (PARTITION BY id_category ORDER BY month)
"""

MARKETING_RETURN_MONTHLY_SQL = f"""{ENTITIES_CTE},
months AS (
    SELECT m::DATE AS month, coalesce(marketing_spend, 0) AS marketing_spend,
           coalesce(new_beneficiaries, 0) AS new_beneficiaries,
           coalesce((SELECT sum(visitors) FROM traffic WHERE date_trunc('month', ds) = m), 0)::BIGINT AS visitors,
           coalesce((SELECT sum(reservations) FROM traffic WHERE date_trunc('month', ds) = m), 0)::BIGINT
               AS site_reservations,
           coalesce((SELECT sum(revenue) FROM reservation WHERE date_trunc('month', ds) = m), 0)::DECIMAL(22,2)
               AS revenue
    FROM generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) calendar(m)
    LEFT JOIN marketing ON marketing.month = m)
SELECT *, CASE WHEN marketing_spend > 0 THEN revenue::DOUBLE / marketing_spend END AS return_on_spend,
       CASE WHEN new_beneficiaries > 0 THEN marketing_spend::DOUBLE / new_beneficiaries END AS cost_per_beneficiary,
       CASE WHEN visitors > 0 THEN site_reservations / visitors END AS conversion_rate
FROM months
"""

REVENUE_ROLLUP_SQL = f"""{ENTITIES_CTE},
labelled AS (
    SELECT {unless_blank("category_name", "'Unknown'")} AS a, {unless_blank("city", "'Unknown'")} AS b,
           coalesce(strftime(ds, '%Y-%m'), 'Unknown') AS c, cancelled, id_event, revenue
    FROM reservation LEFT JOIN service USING (id_service) LEFT JOIN service_category USING (id_service)
    LEFT JOIN provider USING (id_provider))
SELECT (3 - grouping(a) - grouping(b) - grouping(c))::INT AS level, coalesce(a, 'ALL') AS category,
       coalesce(b, 'ALL') AS city, coalesce(c, 'ALL') AS month, count(*) AS reservations,
       count(*) FILTER (cancelled) AS cancelled, count(DISTINCT id_event) AS events,
       sum(revenue)::DECIMAL(22,2) AS revenue
FROM labelled GROUP BY ROLLUP (a, b, c) HAVING count(*) > 0
"""

SEASON_WEATHER_REVENUE_SQL = f"""{STAR_SCHEMA_CTE}
SELECT {unless_blank("s.season", "'Unknown'")} AS season,
       {unless_blank("s.weather_description", "'Unknown'")} AS weather_description, count(*) AS reservations,
       avg(cancelled::INT) AS cancellation_rate, sum(if(cancelled, 0, f.final_price))::DECIMAL(22,2) AS revenue
FROM (FROM ({FACT_SEASON_LOAD_SQL}) {qualify_first_per_key("reservation_sk")}) f
JOIN season s USING (season_sk) JOIN reservation_key USING (reservation_sk) JOIN reservation USING (id_reservation)
GROUP BY 1, 2
"""

CATEGORY_HIERARCHY_SQL = f"""{ENTITIES_CTE}
SELECT id_category, category_name, id_subcategory, subcategory_name, count(id_service) AS services,
       avg(price) AS avg_price
FROM category LEFT JOIN category_link USING (id_category) LEFT JOIN service USING (id_subcategory) GROUP BY ALL
"""

_MENTIONS = union_all(
    f"SELECT bk_competitor, {label(feature)} AS feature, {as_number(rating)} AS rating FROM competitor"
    for feature, rating in FEATURE_RATINGS.items()
)

COMPETITOR_FEATURE_RATINGS_SQL = f"""{ENTITIES_CTE},
mention AS ({_MENTIONS})
SELECT feature, count(*) AS mentions, count(DISTINCT bk_competitor) AS competitors, avg(rating) AS avg_rating,
       (SELECT avg({as_number("starting_price")}) FROM competitor
        WHERE bk_competitor IN (SELECT bk_competitor FROM mention WHERE feature = m.feature)) AS avg_starting_price,
       row_number() OVER (ORDER BY competitors DESC, feature)::INT AS position
FROM mention m WHERE feature IS NOT NULL GROUP BY feature
"""

_SCORE = """(coalesce(own, 0) + personal * (
    (coalesce(in_group, 0) + collective * ((overall + 1) / (SELECT sum(satisfaction) + 1 FROM liked)))
    / (coalesce(group_total, 0) + collective))) / (coalesce(own_total, 0) + personal)"""


def _leave_one_out_sum_sql(*keys: str) -> str:
    return f"if({keys[0]} IS NULL, 0, sum(satisfaction) OVER (PARTITION BY {', '.join(keys)}) - satisfaction)"


def _satisfaction_join_sql(alias: str, join_keys: str) -> str:
    return f"LEFT JOIN (SELECT {join_keys}, sum(satisfaction) AS {alias} FROM liked GROUP BY ALL) USING ({join_keys})"


# Cross joins every beneficiary with every service that has positive satisfaction.
SERVICE_RECOMMENDATIONS_SQL = f"""{ENTITIES_CTE},
planned AS (
    SELECT row_no, id_event, id_beneficiary,
           coalesce({label("type")}, 'any type') || ', ' ||
           CASE WHEN budget >= 1 THEN 'budget from ' || (1::BIGINT << (length(bin(floor(budget)::BIGINT)) - 1))
                ELSE 'any budget' END AS peer_group
    FROM event),
experience AS (
    SELECT id_beneficiary, peer_group, id_service,
           if(cancelled, 0, (least(5, greatest(1, coalesce(rating, 3))) - 1) / 4) AS satisfaction
    FROM reservation LEFT JOIN planned USING (id_event)
    LEFT JOIN (FROM evaluation WHERE rating IS NOT NULL {qualify_last_per_key("id_reservation")}) USING (id_reservation)),
liked AS (FROM experience SEMI JOIN service USING (id_service) WHERE satisfaction > 0),
others AS (
    SELECT sum(satisfaction) OVER (PARTITION BY id_service) - satisfaction AS overall,
           {_leave_one_out_sum_sql("peer_group", "id_service")} AS in_group, {_leave_one_out_sum_sql("peer_group")} AS group_total,
           {_leave_one_out_sum_sql("id_beneficiary", "id_service")} AS own, {_leave_one_out_sum_sql("id_beneficiary")} AS own_total
    FROM liked),
strength AS (SELECT 1 << (2 * range) AS weight FROM range(10)),
chosen AS (
    SELECT personal, collective FROM others, strength a(personal), strength b(collective) GROUP BY personal, collective
    ORDER BY round(avg(ln({_SCORE})), 6) DESC, personal DESC, collective DESC LIMIT 1),
seated AS (
    SELECT id_beneficiary, coalesce(peer_group, 'everyone') AS peer_group
    FROM beneficiary LEFT JOIN (FROM planned {qualify_last_per_key("id_beneficiary")}) USING (id_beneficiary)),
candidate AS (
    SELECT *, {_SCORE} AS score
    FROM seated CROSS JOIN chosen CROSS JOIN (FROM service {_satisfaction_join_sql("overall", "id_service")} WHERE overall > 0)
    {_satisfaction_join_sql("in_group", "peer_group, id_service")} {_satisfaction_join_sql("group_total", "peer_group")}
    {_satisfaction_join_sql("own", "id_beneficiary, id_service")} {_satisfaction_join_sql("own_total", "id_beneficiary")})
SELECT id_beneficiary, row_number() OVER (PARTITION BY id_beneficiary ORDER BY score DESC, id_service)::INT AS rank,
       id_service, price, peer_group, score
FROM candidate QUALIFY rank <= 5
"""

MARKET_DEMAND_LOAD_SQL = f"""{ENTITIES_CTE},
scrape AS (
    SELECT row_no, {label("event_type")} AS event_type, coalesce({label("country")}, 'unknown') AS country,
           {calendar_day(as_iso_date("trend_date"))} AS ds, coalesce({label("source")}, 'unknown') AS source,
           {as_number("demand_index")} AS reading, {as_iso_time("scraped_at")} AS scraped_at
    FROM stg_market_demand),
market AS (
    SELECT event_type, country, date_trunc('month', ds)::DATE AS month, count(*) AS readings,
           avg(reading) AS demand_index
    FROM (FROM scrape WHERE event_type IS NOT NULL AND ds IS NOT NULL AND reading IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY event_type, country, ds, source
                                     ORDER BY scraped_at DESC NULLS LAST, row_no DESC) = 1)
    GROUP BY ALL),
own AS (
    SELECT {label("type")} AS event_type, date_trunc('month', event_day)::DATE AS month, count(*) AS events
    FROM event GROUP BY ALL),
compared AS (SELECT market.*, coalesce(events, 0) AS own_events FROM market LEFT JOIN own USING (event_type, month))
SELECT *, coalesce(own_events / nullif(sum(own_events) OVER kind, 0), 0) * sum(demand_index) OVER kind AS own_index,
       demand_index - own_index AS opportunity
FROM compared WINDOW kind AS (PARTITION BY event_type, country)
"""

BOOKED_SERVICES_SQL = f"""{ENTITIES_CTE}
SELECT id_beneficiary, id_service, max(reservation.drop_date) AS last_delivered
FROM reservation JOIN event USING (id_event) WHERE id_beneficiary IS NOT NULL AND id_service IS NOT NULL GROUP BY ALL
"""
