"""Reports on categories, seasons, marketing and competitors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    make_ym_interval,
    sequence,
    when,
)

from fetemart.functions.arithmetic import mean, money_total, zero_if_null, ratio
from fetemart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    month_start,
    format_month,
)
from fetemart.functions.text import (
    UNKNOWN,
    normalize_label,
    blank_to_null,
    default_if_blank,
    default_if_null,
)
from fetemart.operators.dedup import first_per_key
from fetemart.operators.frames import constant_rows, inline_records, union_all
from fetemart.operators.lookup import lookup
from fetemart.operators.numbering import rank_rows
from fetemart.operators.series import MONTHLY, Series
from fetemart.plans import entities
from fetemart.plans.warehouse import dimensions, facts
from fetemart.sources.schemas import COMPETITOR, PROVIDER, SERVICE
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

# Maps each feature column of the competitor sheet to its rating column.
FEATURE_RATINGS = {
    "top_features": "rating_top_feat",
    "top_features_2": "rating_top_feat_2",
    "top_features_3": "rating_top_feat_3",
}


def market_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly reservations, revenue, market share and growth for each category."""
    sheets = Sheets.exported(spark, source_dir)
    services = entities.enrich_services(
        sheets, id_subcategory=entities.get_category_by_subcategory(sheets)
    )
    category_totals = materialize(
        entities.enrich_reservations(
            sheets, id_service=services.select("id_service", "id_category")
        )
        .filter(isnotnull("id_category") & isnotnull("ds"))
        .groupBy("id_category", month_start("ds").alias("month"))
        .agg(count("*").alias("reservations"), money_total("revenue").alias("revenue"))
    )
    market_series, category_series = (
        Series(keys, "month", MONTHLY) for keys in ([], ["id_category"])
    )
    market_totals = market_series.fill_gaps(
        category_totals.groupBy("month").agg(F.sum("reservations").alias("market"))
    )

    def compute_growth(lag_months: int) -> Column:
        return (
            ratio("reservations", category_series.lag("reservations", lag_months)) - 1
        )

    return (
        category_series.fill_gaps(
            category_totals, span=(CALENDAR_START, CALENDAR_END.replace(day=1))
        )
        .join(broadcast(market_totals), "month")
        .select(
            "id_category",
            "month",
            "reservations",
            "revenue",
            zero_if_null(ratio("reservations", "market")).alias("share"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )


def marketing_return_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute return on marketing spend, cost per sign-up and site conversion rate for each calendar month."""
    sheets = Sheets.exported(spark, source_dir)
    all_months = sequence(
        lit(CALENDAR_START), lit(CALENDAR_END), make_ym_interval(months=lit(1))
    )
    month = month_start("ds").alias("month")
    input_dfs = [
        constant_rows(spark, explode(all_months).alias("month")),
        entities.get_monthly_marketing(sheets),
        entities.get_daily_traffic(sheets).select(month, "visitors", "reservations"),
        entities.reservations(sheets).filter(isnotnull("ds")).select(month, "revenue"),
    ]
    return (
        union_all(input_dfs, pad=True)
        .groupBy("month")
        .agg(
            zero_if_null(F.max("marketing_spend")).alias("marketing_spend"),
            zero_if_null(F.max("new_beneficiaries")).alias("new_beneficiaries"),
            zero_if_null(F.sum("visitors")).alias("visitors"),
            zero_if_null(F.sum("reservations")).alias("site_reservations"),
            money_total("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "return_on_spend": ratio("revenue", "marketing_spend"),
                "cost_per_beneficiary": ratio("marketing_spend", "new_beneficiaries"),
                "conversion_rate": ratio("site_reservations", "visitors"),
            }
        )
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up reservations and revenue by category, provider city and month, with subtotals labelled 'ALL'."""
    sheets = Sheets.exported(spark, source_dir)
    services = entities.enrich_services(
        sheets,
        id_subcategory=entities.get_category_by_subcategory(sheets),
        id_provider=sheets.last(PROVIDER).select("id_provider", "city"),
    ).select(
        "id_service",
        blank_to_null("category_name").alias("category"),
        blank_to_null("city").alias("city"),
    )
    labels = {
        "category": col("category"),
        "city": col("city"),
        "month": format_month("month"),
    }
    totals = (
        entities.enrich_reservations(sheets, id_service=services)
        .fillna(UNKNOWN, ["category", "city"])
        .withColumn("month", month_start("ds"))
        .rollup(*labels)
        .agg(
            (len(labels) - bit_count(grouping_id())).alias("level"),
            count("*").alias("reservations"),
            count_if("cancelled").alias("cancelled"),
            count_distinct("id_event").alias("events"),
            money_total("revenue").alias("revenue"),
        )
    )
    label_cols = (
        when(col("level") > depth, default_if_null(label)).otherwise("ALL").alias(name)
        for depth, (name, label) in enumerate(labels.items())
    )
    return totals.select(
        "level", *label_cols, "reservations", "cancelled", "events", "revenue"
    )


def season_weather_revenue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate reservations, cancellation rate and revenue by the season and weather on the event date.

    Reads the stored season fact table and keeps the first row for each reservation.
    """
    warehouse = Store(spark, output_dir)
    season_fact = facts.load_fact(
        facts.SEASON, Sheets.exported(spark, source_dir), warehouse
    )
    reservation_dim = warehouse.read(dimensions.RESERVATION.name).hint("merge")
    reservations = first_per_key(season_fact, "reservation_sk").join(
        reservation_dim, "reservation_sk"
    )
    is_cancelled = entities.is_cancelled("status")
    return (
        lookup(
            reservations,
            warehouse.read(dimensions.SEASON.name),
            "season_sk",
            keyed_like=season_fact,
        )
        .groupBy(
            *(
                default_if_blank(name).alias(name)
                for name in ("season", "weather_description")
            )
        )
        .agg(
            count("*").alias("reservations"),
            (count_if(is_cancelled) / count("*")).alias("cancellation_rate"),
            money_total(when(~is_cancelled, col("final_price"))).alias("revenue"),
        )
    )


def category_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each category's subcategories with their service count and average price.

    Returns the full hierarchy, whereas the category dimension keeps only one subcategory per category.
    """
    sheets = Sheets.exported(spark, source_dir)
    services = sheets.last(SERVICE)
    service_stats = services.groupBy("id_subcategory").agg(
        count("*").alias("services"), mean("price").alias("avg_price")
    )
    return (
        entities.get_categories(sheets)
        .join(
            dimensions.get_category_bridge(sheets).join(
                service_stats, "id_subcategory", "left"
            ),
            "id_category",
            "left",
        )
        .select(
            "id_category",
            "category_name",
            "id_subcategory",
            "subcategory_name",
            "services",
            "avg_price",
        )
        .fillna(0, ["services"])
    )


def competitor_feature_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank advertised features by competitor count, with their mean rating and the competitors' mean price."""
    mentions = inline_records(
        {"feature": normalize_label(name), "rating": col(rating)}
        for name, rating in FEATURE_RATINGS.items()
    )
    feature_stats = (
        Sheets.exported(spark, source_dir)
        .first(COMPETITOR)
        .select("bk_competitor", "starting_price", mentions)
        .filter(isnotnull("feature"))
        .groupBy("bk_competitor", "starting_price", "feature")
        .agg(
            count("*").alias("mentions"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .groupBy("feature")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("competitors"),
            ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
            mean("starting_price").alias("avg_starting_price"),
        )
    )
    ranked_df = rank_rows(feature_stats, [desc("competitors"), "feature"], "position")
    return ranked_df.withColumn("position", col("position").cast("int"))
