"""DuckDB reference queries for the deterministic imputation jobs."""

from fetemart.plans.imputation.policy import DEFAULT_POLICY
from fetemart.plans.sql import ENTITIES_CTE, as_number, pearson, union_all, unless_blank

# Pairwise distances between unpriced listings and all candidate donors.
_DONOR_DISTANCES_CTE = f"""
WITH listing AS (
    SELECT DISTINCT row_no, ({as_number("starting_price")})::DOUBLE AS price, {as_number("rating_stars")} AS stars,
           {as_number("value_money")} AS worth, {as_number("functionality")} AS functionality
    FROM stg_competitor),
score AS (
    SELECT *, coalesce(nullif(stddev_pop(value) OVER (PARTITION BY feature), 0), 1) AS deviation
    FROM (UNPIVOT listing ON stars, worth, functionality INTO NAME feature VALUE value)),
pair AS (
    SELECT own.row_no, donor.row_no AS donor_row_no, donor.price,
           sqrt(4 * avg(((own.value - donor.value)::DOUBLE / own.deviation) ** 2)) AS distance
    FROM score own JOIN score donor USING (feature)
    WHERE own.price IS NULL AND donor.price IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY round(distance, 9), donor_row_no) AS place FROM pair)
"""

IMPUTE_COMPETITOR_PRICE_KNN_SQL = f"""{_DONOR_DISTANCES_CTE},
estimated AS (
    SELECT row_no, coalesce(avg(price) FILTER (distance = 0), sum(price / distance) / sum(1 / distance)) AS estimate
    FROM ranked WHERE place <= 5 GROUP BY row_no)
SELECT row_no, coalesce(price, estimate, avg(price) OVER ()) AS starting_price, price IS NULL AS imputed
FROM listing LEFT JOIN estimated USING (row_no)
"""

IMPUTE_REVIEW_TITLE_MODE_SQL = f"""{ENTITIES_CTE},
titled AS (SELECT bk_comment, {unless_blank("replace(title, chr(34), '')")} AS given FROM review)
SELECT bk_comment,
       coalesce(given, (SELECT given FROM titled GROUP BY given ORDER BY count(given) DESC, given LIMIT 1)) AS title,
       given IS NULL AS imputed
FROM titled
"""

IMPUTE_BOOKED_PRICE_MEDIAN_SQL = f"""{ENTITIES_CTE}
SELECT id_reservation, coalesce(s.price::DOUBLE, median(s.price::DOUBLE) OVER ()) AS price, s.price IS NULL AS imputed,
       coalesce(title, 'Unknown') AS title, cancelled
FROM reservation LEFT JOIN service s USING (id_service)
"""

_DESCRIPTION_LENGTH = f"length({unless_blank('description')})"

IMPUTATION_CORRELATIONS_SQL = ENTITIES_CTE + union_all(
    f"""SELECT '{target}' AS target, '{predictor}' AS predictor, count(x + y) AS pairs,
               {pearson("x", "y")} AS correlation
        FROM (SELECT {x} AS x, {y} AS y FROM {entity})"""
    for entity, target, x, predictor, y in (
        (
            "review",
            "description_length",
            _DESCRIPTION_LENGTH,
            "title_length",
            f"length({unless_blank('title')})",
        ),
        (
            "review",
            "description_length",
            _DESCRIPTION_LENGTH,
            "rating",
            as_number("rating"),
        ),
        (
            "competitor",
            "starting_price",
            as_number("starting_price"),
            "rating_stars",
            as_number("rating_stars"),
        ),
        (
            "competitor",
            "starting_price",
            as_number("starting_price"),
            "value_money",
            as_number("value_money"),
        ),
    )
)

EVENT_MODEL_FEATURES_SQL = f"""{ENTITIES_CTE},
coded AS (SELECT *, (dense_rank() OVER (ORDER BY coalesce(type, 'nan')) - 1)::INT AS type_code FROM event)
SELECT id_event, type_code,
       [(place = type_code)::INT FOR place IN range(max(type_code) OVER () + 1)] AS type_one_hot,
       month(event_date)::INT AS event_month,
       (budget - avg(budget) OVER ()) / coalesce(nullif(stddev_pop(budget) OVER (), 0), 1) AS budget_z
FROM coded
"""

# Inputs to the model-based imputation jobs.
RANKED_DONORS_SQL = f"{_DONOR_DISTANCES_CTE} FROM ranked"

REVIEW_VARIABLES_SQL = f"""{ENTITIES_CTE}
SELECT bk_comment, length({unless_blank("title")}) AS title_length, {as_number("rating")} AS rating,
       {_DESCRIPTION_LENGTH} AS description_length
FROM review
"""

BUDGET_FEATURES_SQL = f"{ENTITIES_CTE} SELECT id_event, type AS main, month(event_date) AS other FROM event"

LIST_PRICE_FEATURES_SQL = f"""{ENTITIES_CTE}
SELECT id_service, {unless_blank("id_subcategory")} AS main, {unless_blank("title")} AS other FROM service
"""

_NUMBER_COLUMNS = ("price", "budget", "starting_price")

POLICY_GAPS_SQL = union_all(
    f"""SELECT '{rule.sheet.name}' AS table_name, '{rule.column}' AS column_name, count(*) AS total_rows,
               count(*) - count({(as_number if rule.column in _NUMBER_COLUMNS else unless_blank)(rule.column)})
                   AS missing_before
        FROM {rule.sheet.name}"""
    for rule in DEFAULT_POLICY
)
