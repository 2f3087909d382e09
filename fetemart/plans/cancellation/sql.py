"""DuckDB reference queries for the deterministic cancellation jobs."""

from fetemart.plans.cancellation.features import FEATURES
from fetemart.plans.sql import ENTITIES_CTE, STAR_SCHEMA_CTE, pearson

_CALENDAR_AND_LAG_COLUMNS = """
    month_num::INT AS month_num, ((month_num + 2) // 3)::INT AS quarter, (month_num > 9)::INT AS is_q4,
    lag(cancellation_rate, 1, 0) OVER periods AS cancel_rate_lag1,
    lag(cancellation_rate, 2, 0) OVER periods AS cancel_rate_lag2
"""

CATEGORISED_BOOKINGS_CTE = f"""{STAR_SCHEMA_CTE},
booking AS (
    SELECT date_trunc('month', event_day)::DATE AS month, category_name, price, cancelled
    FROM fact JOIN reservation USING (id_reservation) WHERE id_category IS NOT NULL)
"""

CATEGORY_RATES_SQL = f"""{CATEGORISED_BOOKINGS_CTE}
SELECT month, category_name AS category, avg(cancelled::INT) AS actual_rate
FROM booking WHERE category_name IS NOT NULL GROUP BY ALL
"""

CANCELLATION_MONTHLY_FEATURES_SQL = f"""{CATEGORISED_BOOKINGS_CTE},
months AS (
    SELECT month, count(price) AS total_reservations, count(*) FILTER (cancelled) AS cancelled_count,
           coalesce(avg(cancelled::INT), 0) AS cancellation_rate, coalesce(avg(price), 0) AS avg_price,
           coalesce(stddev_samp(price), 0) AS std_price, coalesce(max(price) - min(price), 0)::DOUBLE AS price_range,
           month(month) AS month_num
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM booking)
    LEFT JOIN booking USING (month) GROUP BY month)
SELECT * EXCLUDE (month_num), {_CALENDAR_AND_LAG_COLUMNS} FROM months WINDOW periods AS (ORDER BY month)
"""

CANCELLATION_BUCKET_FEATURES_SQL = f"""{ENTITIES_CTE},
numbered AS (
    SELECT status, cancelled AS is_cancelled, coalesce(price::DOUBLE, median(price::DOUBLE) OVER (), 0) AS price,
           row_number() OVER (ORDER BY reservation.row_no) - 1 AS number, count(*) OVER () AS n
    FROM reservation LEFT JOIN service USING (id_service)),
buckets AS (
    SELECT least(47, number // (n // 48))::INT AS bucket, count(*) AS total_reservations,
           count(*) FILTER (is_cancelled) AS cancelled, count(*) FILTER (status = 'confirmed') AS confirmed,
           count(*) FILTER (status = 'pending') AS pending, cancelled / count(*) AS cancellation_rate,
           confirmed / count(*) AS confirmation_rate, avg(price) AS avg_price, stddev_samp(price) AS std_price,
           max(price) - min(price) AS price_range
    FROM numbered WHERE n >= 96 GROUP BY 1)
SELECT * EXCLUDE (month_num), {_CALENDAR_AND_LAG_COLUMNS}
FROM (SELECT *, bucket % 12 + 1 AS month_num FROM buckets) WINDOW periods AS (ORDER BY bucket) QUALIFY bucket >= 2
"""

_CORRELATION_COLUMNS = ["cancellation_rate", *FEATURES]

CANCELLATION_CORRELATION_MATRIX_SQL = f"""
WITH cell AS (
    SELECT bucket, unnest({_CORRELATION_COLUMNS}) AS feature, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS value
    FROM ({CANCELLATION_BUCKET_FEATURES_SQL})
    UNION ALL SELECT -1, unnest({_CORRELATION_COLUMNS}), NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, {pearson("a.value", "b.value")} AS correlation
FROM cell a JOIN cell b USING (bucket) GROUP BY 1, 2
"""

CANCELLATION_RATE_HISTOGRAM_SQL = f"""{ENTITIES_CTE},
rated AS (
    SELECT count(*) FILTER (cancelled)::HUGEINT AS c, count(*)::HUGEINT AS t, c / t AS rate
    FROM reservation WHERE id_service IS NOT NULL GROUP BY id_service),
bounds AS (
    SELECT arg_min(c, rate) AS low_c, arg_min(t, rate) AS low_t, arg_max(c, rate) AS high_c, arg_max(t, rate) AS high_t,
           if(min(rate) = max(rate), 0.5, 0) AS margin, min(rate) - margin AS low, max(rate) + margin AS high
    FROM rated HAVING count(*) > 0),
binned AS (
    SELECT t, if(margin > 0, 7, least(14, 15 * (c * low_t - low_c * t) * high_t
                                          // nullif(t * (high_c * low_t - low_c * high_t), 0))) AS bin
    FROM rated, bounds)
SELECT bin::INT AS bin, low + (high - low) * bin / 15 AS lower_edge, low + (high - low) * (bin + 1) / 15 AS upper_edge,
       count(t) AS services, coalesce(sum(t), 0)::BIGINT AS reservations
FROM (SELECT low, high, unnest(range(15)) AS bin FROM bounds) LEFT JOIN binned USING (bin) GROUP BY bin, low, high
"""
