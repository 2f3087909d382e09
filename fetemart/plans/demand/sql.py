"""DuckDB reference queries for the deterministic demand jobs."""

from fetemart.plans.sql import ENTITIES_CTE, STAR_SCHEMA_CTE, pearson, union_all

_DATE_SPINE = "unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds"


def _min_max_scale_sql(column: str, window_spec: str = "") -> str:
    min_expr = f"min({column}) OVER ({window_spec})"
    max_expr = f"max({column}) OVER ({window_spec})"
    return f"({column} - {min_expr})::DOUBLE / (({max_expr} - {min_expr})::DOUBLE + 1e-9) AS {column}_norm"


DAILY_DEMAND_CTE = f"""{STAR_SCHEMA_CTE},
category_days AS (
    SELECT ds, id_category, sum(reservations)::BIGINT AS y, sum(marketing_spend)::DECIMAL(22,2) AS marketing_spend,
           sum(visitors)::BIGINT AS visitors, sum(new_beneficiaries)::BIGINT AS new_beneficiaries,
           avg(rating) AS avg_rating, avg(final_price) AS avg_price
    FROM fact WHERE reservations > 0 GROUP BY ds, id_category),
dense_days AS (
    SELECT ds, coalesce(sum(y), 0)::BIGINT AS y, coalesce(sum(marketing_spend), 0)::DECIMAL(22,2) AS marketing_spend,
           coalesce(sum(visitors), 0)::BIGINT AS visitors,
           coalesce(sum(new_beneficiaries), 0)::BIGINT AS new_beneficiaries,
           coalesce(avg(avg_rating), 0) AS avg_rating, coalesce(avg(avg_price), 0) AS avg_price
    FROM (SELECT {_DATE_SPINE} FROM category_days) LEFT JOIN category_days USING (ds) GROUP BY ds),
windowed AS (
    SELECT ds, y, marketing_spend, visitors,
           lag(marketing_spend, 7) OVER days AS marketing_lag7, lag(marketing_spend, 14) OVER days AS marketing_lag14,
           avg(marketing_spend) OVER (days ROWS 13 PRECEDING) AS marketing_roll14,
           avg(visitors) OVER (days ROWS 6 PRECEDING) AS visitors_roll7,
           avg(visitors) OVER (days ROWS 13 PRECEDING) AS visitors_roll14,
           lag(y, 7) OVER days AS y_lag7, lag(y, 14) OVER days AS y_lag14,
           avg(y) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS y_roll7,
           (isodow(ds) - 1)::INT AS dow, (isodow(ds) > 5)::INT AS is_weekend, week(ds)::INT AS week_of_year,
           month(ds)::INT AS month, quarter(ds)::INT AS quarter
    FROM dense_days WINDOW days AS (ORDER BY ds)),
features AS (
    SELECT *, {_min_max_scale_sql("marketing_lag7")}, {_min_max_scale_sql("marketing_roll14")}, {_min_max_scale_sql("visitors_roll7")}
    FROM windowed QUALIFY ds >= min(ds) OVER () + 7)
"""

DAILY_CATEGORY_SERIES_SQL = f"{DAILY_DEMAND_CTE} FROM category_days"

DAILY_SERIES_DENSE_SQL = f"{DAILY_DEMAND_CTE} FROM dense_days"

FORECAST_FEATURES_SQL = f"{DAILY_DEMAND_CTE} FROM features"

FORECAST_FUTURE_FRAME_SQL = f"""{DAILY_DEMAND_CTE}
SELECT *, (isodow(ds) > 5)::INT AS is_weekend
FROM (SELECT ds, false AS is_future, marketing_lag7_norm, marketing_roll14_norm, visitors_roll7_norm FROM features
      UNION ALL
      SELECT max(ds) + unnest(range(1, 31))::INT, true, avg(marketing_lag7_norm), avg(marketing_roll14_norm),
             avg(visitors_roll7_norm)
      FROM (FROM features ORDER BY ds DESC LIMIT 30) HAVING count(*) > 0)
"""

DEMAND_DRIVER_CORRELATIONS_SQL = DAILY_DEMAND_CTE + union_all(
    f"""SELECT '{feature}' AS feature, count(*) AS days, {pearson("features.y", feature)} AS correlation
        FROM features JOIN dense_days USING (ds)"""
    for feature in (
        "marketing_lag7",
        "marketing_roll14",
        "visitors_roll7",
        "is_weekend",
        "new_beneficiaries",
    )
)


def _seasonal_profile_sql(table_name: str, select_prefix: str = "") -> str:
    return union_all(
        f"""SELECT {select_prefix} '{cycle}' AS cycle, ({position})::INT AS position, count(*) AS days, avg(y) AS mean_y
            FROM {table_name} GROUP BY ALL"""
        for cycle, position in (("weekday", "isodow(ds) - 1"), ("month", "month(ds)"))
    )


DEMAND_SEASONAL_PROFILE_SQL = DAILY_DEMAND_CTE + _seasonal_profile_sql("features")

DAILY_SERIES_AUDIT_SQL = f"""{STAR_SCHEMA_CTE},
sums AS (
    SELECT ds, sum(reservations)::DOUBLE AS y, sum(marketing_spend)::DOUBLE AS marketing_spend,
           sum(visitors)::DOUBLE AS visitors
    FROM fact GROUP BY ds)
SELECT measure, count(*) AS days_with_data, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum,
       count(*) FILTER (x = 0) AS zero_days, max(ds) - min(ds) + 1 AS days_in_range,
       days_in_range - days_with_data AS missing_days
FROM (UNPIVOT sums ON y, marketing_spend, visitors INTO NAME measure VALUE x) GROUP BY measure
"""

DAILY_SERIES_GAPS_SQL = f"""{STAR_SCHEMA_CTE}
SELECT min(ds) AS gap_start, max(ds) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT ds, ds - row_number() OVER (ORDER BY ds)::INT AS stretch
      FROM (SELECT {_DATE_SPINE} FROM fact EXCEPT SELECT ds FROM fact))
GROUP BY stretch
"""

DAILY_SERIES_PER_DAY_SQL = f"""{ENTITIES_CTE}
SELECT ds, (SELECT count(*) FROM reservation WHERE reservation.ds = days.ds) AS bookings,
       coalesce(visitors, 0) AS visitors, coalesce(reservations, 0) AS site_reservations,
       coalesce(marketing_spend, 0) AS month_spend
FROM (SELECT {_DATE_SPINE} FROM reservation) days
LEFT JOIN traffic USING (ds) LEFT JOIN marketing ON month = date_trunc('month', ds)
"""

PROVIDER_DAYS_CTE = f"""{ENTITIES_CTE},
booked AS (
    SELECT id_provider, ds, count(*) AS y FROM reservation JOIN service USING (id_service)
    WHERE id_provider IS NOT NULL AND ds IS NOT NULL GROUP BY ALL),
provider_days AS (
    SELECT id_provider, ds, coalesce(y, 0) AS y
    FROM (SELECT id_provider, {_DATE_SPINE} FROM booked GROUP BY id_provider) LEFT JOIN booked USING (id_provider, ds)),
spans AS (SELECT id_provider, min(ds) AS first_day, max(ds) AS last_day FROM booked GROUP BY id_provider)
"""

PROVIDER_MISSING_DAYS_SQL = f"""{PROVIDER_DAYS_CTE}
SELECT id_provider, min(ds) AS gap_start, max(ds) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT *, sum(y) OVER (PARTITION BY id_provider ORDER BY ds) AS stretch FROM provider_days)
WHERE y = 0 GROUP BY id_provider, stretch
"""

PROVIDER_SEASONAL_PROFILE_SQL = PROVIDER_DAYS_CTE + _seasonal_profile_sql(
    "provider_days", "id_provider,"
)

PROVIDER_DAILY_FEATURES_SQL = f"""{PROVIDER_DAYS_CTE}
SELECT *, {_min_max_scale_sql("y_roll7", "PARTITION BY id_provider")}
FROM (SELECT *, lag(y, 7) OVER days AS y_lag7, lag(y, 14) OVER days AS y_lag14,
             avg(y) OVER (days ROWS 6 PRECEDING) AS y_roll7, avg(y) OVER (days ROWS 13 PRECEDING) AS y_roll14,
             avg(y) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS y_prior7
      FROM provider_days WINDOW days AS (PARTITION BY id_provider ORDER BY ds))
"""

_SEASONAL_NAIVE_CTE = """
predicted AS (
    SELECT c.id_provider, horizon, actual.y, earlier.y AS p
    FROM (SELECT *, unnest(range(1, 31))::INT AS horizon FROM cutoffs) c
    JOIN provider_days actual ON actual.id_provider = c.id_provider AND actual.ds = cutoff + horizon
    JOIN provider_days earlier
      ON earlier.id_provider = c.id_provider AND earlier.ds = cutoff + horizon - 7 * ceil(horizon / 7)::INT)
"""
_ERROR_METRICS = "avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse"

PROVIDER_NAIVE_BACKTEST_SQL = f"""{PROVIDER_DAYS_CTE},
cutoffs AS (SELECT id_provider, last_day - 30 AS cutoff FROM spans WHERE last_day - first_day >= 60),
{_SEASONAL_NAIVE_CTE}
SELECT id_provider, (last_day - first_day + 1)::INT AS days, {_ERROR_METRICS}, 100 * avg(abs(y - p) / nullif(y, 0)) AS mape,
       1 - avg((y - p) ** 2) / nullif(var_pop(y), 0) AS r2, least(100, 100 * abs(sum(y) - sum(p)) / sum(y)) AS risk,
       100 - risk AS volume_accuracy,
       if(count(y) > 0, greatest(0, 100 * (1 - sum(abs(y - p)) / sum(y))), NULL) AS weighted_accuracy
FROM spans LEFT JOIN predicted USING (id_provider) GROUP BY id_provider, first_day, last_day
"""

BACKTEST_ERROR_BY_HORIZON_SQL = f"""{PROVIDER_DAYS_CTE},
cutoffs AS (
    SELECT id_provider, ds AS cutoff FROM provider_days JOIN spans USING (id_provider)
    WHERE (last_day - ds) % 90 = 30 AND ds - first_day >= 365),
{_SEASONAL_NAIVE_CTE}
SELECT horizon, count(*) AS points, {_ERROR_METRICS}, avg(abs(y - p) / nullif(y, 0)) AS mape FROM predicted GROUP BY horizon
"""

SERVICE_LINEAR_TREND_SQL = f"""{ENTITIES_CTE},
booked AS (
    SELECT id_service, date_trunc('month', ds)::DATE AS month, count(*) AS y FROM reservation
    WHERE id_service IS NOT NULL AND ds IS NOT NULL GROUP BY ALL),
dense AS (
    SELECT id_service, month, coalesce(y, 0) AS y, row_number() OVER (PARTITION BY id_service ORDER BY month) - 1 AS x
    FROM (SELECT id_service, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM booked GROUP BY id_service)
    LEFT JOIN booked USING (id_service, month))
SELECT id_service, min(month) AS first_month, count(*)::INT AS months,
       if(months > 1, regr_slope(y, x), NULL) AS slope, if(months > 1, regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r2,
       if(months > 1, greatest(0, intercept + slope * months), NULL) AS next_month
FROM dense GROUP BY id_service
"""

# Reference queries for the model-independent parts of the forecast outputs.
CATEGORY_ACTUALS_SQL = f"""{STAR_SCHEMA_CTE}
SELECT ds, coalesce(category_name, 'Forecast/Total') AS category, sum(reservations)::BIGINT AS actual
FROM fact WHERE id_category IS NOT NULL GROUP BY ALL
"""

PROVIDER_HISTORIES_SQL = f"""{PROVIDER_DAYS_CTE}
SELECT id_provider, max(ds) + 30 AS ds, count(*) AS history_days, sum(y)::BIGINT AS history_total,
       sqrt(avg((y - usual) ** 2)) AS baseline_rmse
FROM (SELECT *, avg(y) OVER (PARTITION BY id_provider, isodow(ds)) AS usual FROM provider_days)
GROUP BY id_provider HAVING count(*) FILTER (y > 0) >= 60 ORDER BY id_provider
"""
