"""Refresh the demand and cancellation analyses after each warehouse load."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fetemart.operators.frames import union_all
from fetemart.plans.cancellation import dashboard as cancellations
from fetemart.plans.demand import dashboard as demand
from fetemart.plans.demand import forecasts, series
from fetemart.plans.warehouse.bookings import read_bookings
from fetemart.plans.warehouse.fact_merge import merge_fact
from fetemart.session import run_concurrently
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store

# Limit concurrency because each running analysis holds its query plans and model in driver memory.
MAX_CONCURRENT_ANALYSES = 2


def _summarise_table(table_name: str, df: DataFrame) -> DataFrame:
    def get_first_existing_column(*columns: str) -> Column:
        return next(
            (col(column) for column in columns if column in df.columns), lit(None)
        )

    date_column = get_first_existing_column("ds", "month").cast("date")
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("stored_rows"),
        F.min(date_column).alias("first_day"),
        F.max(date_column).alias("last_day"),
        F.sum(
            get_first_existing_column("y", "actual", "total_reservations").cast(
                "bigint"
            )
        ).alias("total"),
    )


def refresh_analytics(
    spark: SparkSession, warehouse_dir: str, results_dir: str
) -> DataFrame:
    """Overwrite the eleven result tables using only the stored fact and dimension tables.

    The fact table is joined to its dimensions once and reused by every analysis.
    Returns each table's row count, date range and total demand, as read back from storage.
    """
    bookings = materialize(read_bookings(Store(spark, warehouse_dir)))
    results_store = Store(spark, results_dir)
    demand_features = materialize(series.build_total_features(bookings))
    analyses = {
        "cancellation_dashboard_kpis": (cancellations.card_table, bookings),
        "cancellation_dashboard_series": (cancellations.chart_table, bookings),
        "cancellation_monthly_features": (cancellations.monthly_features, bookings),
        "daily_category_series": (series.category_series, bookings),
        "daily_series_audit": (series.series_audit, bookings),
        "forecast_by_category": (forecasts.category_forecasts, bookings),
        "forecast_dashboard_kpis": (demand.card_table, bookings),
        "forecast_dashboard_series": (demand.chart_table, bookings),
        "forecast_features": (series.feature_table, demand_features),
        "forecast_holdout": (forecasts.holdout_table, demand_features),
        "forecast_publish": (forecasts.forecast_table, demand_features),
    }

    def refresh_table(table_name: str) -> DataFrame:
        transform, input_df = analyses[table_name]
        return _summarise_table(
            table_name, results_store.table(table_name).replace(transform(input_df))
        )

    return union_all(
        run_concurrently(spark, refresh_table, analyses, MAX_CONCURRENT_ANALYSES)
    )


def analytics_refresh_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Load the warehouse in two stages, and refresh all analyses, forecasts and dashboards after each.

    The first stage loads data delivered before ``split_day``. Results are written to the warehouse's
    ``analytics`` directory. Returns the summaries of both refreshes.
    """
    sheets = Sheets.exported(spark, source_dir)
    warehouse = Store(spark, output_dir)
    summaries = []
    for refresh_no, batch in enumerate((sheets.delivered_before(split_day), sheets), 1):
        merge_fact(batch, warehouse)
        summary = refresh_analytics(
            spark, warehouse.root, f"{warehouse.root}/analytics"
        )
        summaries.append(summary.select(lit(refresh_no).alias("refresh_no"), "*"))
    return union_all(summaries)
