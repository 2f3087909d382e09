"""Stage an external event demand index and compare it with the marketplace's event volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from fetemart.functions.arithmetic import mean, zero_if_null, ratio
from fetemart.functions.dates import calendar_day, month_start
from fetemart.functions.text import normalize_label, default_if_null
from fetemart.operators.dedup import last_per_key
from fetemart.plans.staging.loads import stage_sheet
from fetemart.sources.schemas import EVENT, MARKET_DEMAND
from fetemart.sources.sheets import Sheets, parse_sheet
from fetemart.sources.store import Store


def _get_latest_readings(staged_df: DataFrame) -> DataFrame:
    """Return the most recently scraped valid index for each event type, country, calendar day and source.

    Ties on ``scraped_at`` are broken by the highest ``row_no``. Null timestamps sort as oldest.
    """
    readings = parse_sheet(staged_df, MARKET_DEMAND).select(
        normalize_label("event_type").alias("event_type"),
        default_if_null(normalize_label("country"), "unknown").alias("country"),
        calendar_day("trend_date").alias("ds"),
        default_if_null(normalize_label("source"), "unknown").alias("source"),
        "demand_index",
        struct("scraped_at", "row_no").alias("recency"),
    )
    valid_readings = readings.filter(isnotnull("demand_index"))
    return last_per_key(
        valid_readings, "event_type", "country", "ds", "source", order="recency"
    )


def market_demand_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the external demand index and compare it with marketplace events by event type, country and month.

    New feed rows are appended to the staging table exactly once. Labels are trimmed and lowercased
    before matching. ``demand_index`` is the monthly mean of the latest readings. ``own_index`` is the
    marketplace's monthly event count, rescaled to the same mean as ``demand_index`` for each event type and
    country. A positive ``opportunity`` means market demand exceeds the marketplace's activity that month.
    """
    sheets = Sheets.exported(spark, source_dir)
    monthly_demand = (
        _get_latest_readings(
            stage_sheet(sheets, MARKET_DEMAND, Store(spark, output_dir))
        )
        .groupBy("event_type", "country", month_start("ds").alias("month"))
        .agg(count("*").alias("readings"), mean("demand_index").alias("demand_index"))
    )
    event_counts = (
        sheets.last(EVENT)
        .groupBy(
            normalize_label("type").alias("event_type"),
            month_start(calendar_day("event_date")).alias("month"),
        )
        .agg(count("*").alias("own_events"))
    )
    window = Window.partitionBy("event_type", "country")
    own_events = zero_if_null("own_events")
    own_index = zero_if_null(
        ratio(own_events, F.sum("own_events").over(window))
    ) * F.sum("demand_index").over(window)
    return monthly_demand.join(event_counts, ["event_type", "month"], "left").select(
        *monthly_demand.columns,
        own_events.alias("own_events"),
        own_index.alias("own_index"),
        (col("demand_index") - own_index).alias("opportunity"),
    )
