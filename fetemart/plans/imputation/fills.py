"""Jobs that each impute one column and return the estimates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from fetemart.functions.text import (
    blank_to_null,
    default_if_null,
    is_blank,
    remove_quotes,
)
from fetemart.models.chained import impute_chained_equations
from fetemart.models.text_classifier import TextClassifier
from fetemart.operators.dedup import last_per_key, deduplicate_by_row_no
from fetemart.operators.quantiles import median
from fetemart.plans import entities
from fetemart.plans.imputation import methods
from fetemart.plans.imputation.features import build_review_features
from fetemart.sources.delimited import PIPE_DELIMITED
from fetemart.sources.schemas import COMPETITOR, EVENT, REVIEW, SERVICE, Sheet
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

NEIGHBOUR_SLACK = 1.09
HOLDOUT_SEED = 42


def _materialize_with_raw_cells(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    return materialize(methods.with_raw_cells(raw_df, sheet))


def _load_latest_rows(spark: SparkSession, source_dir: str, sheet: Sheet) -> DataFrame:
    keyed_df = (
        Sheets.exported(spark, source_dir)
        .raw(sheet)
        .withColumn("_key", sheet.parsed_key())
    )
    return _materialize_with_raw_cells(last_per_key(keyed_df, "_key"), sheet)


def _build_imputed_columns(column: str) -> list[Column]:
    return [
        coalesce(col(column).cast("double"), "estimate").alias(column),
        isnull(column).alias("imputed"),
    ]


def impute_competitor_price_knn(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing competitor prices from the five nearest neighbours, and export the imputed sheet."""
    listings = _materialize_with_raw_cells(
        deduplicate_by_row_no(Sheets.exported(spark, source_dir).raw(COMPETITOR)),
        COMPETITOR,
    )
    estimates = listings.join(
        materialize(methods.estimate_starting_prices(listings).drop("donors")),
        "row_no",
        "left",
    )
    export_dir = Store(spark, output_dir).export_folder("competitor_completed")
    PIPE_DELIMITED.write(
        methods.fill_missing_cells(estimates, COMPETITOR, "starting_price"), export_dir
    )
    return estimates.select("row_no", *_build_imputed_columns("starting_price"))


def impute_competitor_price_approx(
    spark: SparkSession, source_dir: str, slack: float = NEIGHBOUR_SLACK
) -> DataFrame:
    """Estimate missing competitor prices from approximate nearest neighbours, and list the donor rows used.

    Each donor's distance is at most ``slack`` times that of the exact fifth nearest neighbour.
    """
    listings = methods.deduplicate_listings(
        Sheets.exported(spark, source_dir).typed(COMPETITOR)
    )
    return methods.estimate_starting_prices(listings, slack).select(
        "row_no",
        size("donors").alias("donor_count"),
        col("donors").alias("donor_row_nos"),
        col("estimate").alias("starting_price"),
    )


def impute_event_budget_forest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing event budgets with a random forest on type and month, and export the imputed sheet."""
    estimates = methods.estimate_budgets(_load_latest_rows(spark, source_dir, EVENT))
    export_dir = Store(spark, output_dir).export_folder("event_completed")
    PIPE_DELIMITED.write(
        methods.fill_missing_cells(estimates, EVENT, "budget"), export_dir
    )
    return estimates.select(
        "id_event",
        "event_month",
        col("budget").alias("given_budget"),
        "estimate",
        *_build_imputed_columns("budget")
    )


def impute_service_price_forest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing list prices with a random forest on subcategory and title, and stage the imputed services."""
    estimates = methods.estimate_list_prices(
        _load_latest_rows(spark, source_dir, SERVICE)
    )
    Store(spark, output_dir).table("stg_service_priced").replace(
        methods.fill_missing_cells(estimates, SERVICE, "price")
    )
    return estimates.select(
        "id_service",
        col("price").alias("given_price"),
        "estimate",
        *_build_imputed_columns("price")
    )


def impute_service_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each service's title from its description, holding out 20% of the labelled rows as a test set."""
    has_title = ~is_blank("title")
    services = materialize(
        Sheets.exported(spark, source_dir)
        .last(SERVICE)
        .filter(~is_blank("description"))
        .select(
            "id_service",
            blank_to_null("title").alias("given_title"),
            (
                has_title & (pmod(xxhash64("id_service", lit(HOLDOUT_SEED)), 5) == 0)
            ).alias("is_test"),
            "description",
        )
    )
    train_df = services.filter(isnotnull("given_title") & ~col("is_test"))
    predictions = TextClassifier.fit(train_df, "description", "given_title").predict(
        services, "description"
    )
    return predictions.drop("description").withColumnRenamed(
        "predicted", "predicted_title"
    )


def impute_review_chained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing review ratings and text lengths from each other using chained equations."""
    reviews = build_review_features(Sheets.exported(spark, source_dir))
    feature_cols = ["title_length", "rating", "description_length"]
    with_null_counts = reviews.withColumn(
        "missing_values", sum(isnull(name).cast("int") for name in feature_cols)
    )
    return impute_chained_equations(with_null_counts, feature_cols)


def impute_review_title_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing review titles with the most frequent title. Quotes are removed from all titles."""
    reviews = Sheets.exported(spark, source_dir).first(REVIEW)
    title = blank_to_null(remove_quotes("title"))
    mode = lit(methods.get_most_frequent_text(reviews, "title"))
    return reviews.select(
        "bk_comment",
        coalesce(title, mode).alias("title"),
        title.isNull().alias("imputed"),
    )


def impute_booked_price_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each reservation to its service's list price and title, defaulting to the median price and 'Unknown'."""
    sheets = Sheets.exported(spark, source_dir)
    services = sheets.last(SERVICE).select("id_service", "price", "title")
    reservations = entities.enrich_reservations(sheets, id_service=services)
    return reservations.withColumn(
        "estimate", lit(median(reservations, "price"))
    ).select(
        "id_reservation",
        *_build_imputed_columns("price"),
        default_if_null("title").alias("title"),
        "cancelled"
    )
