"""Features for the imputation models, and the correlations used to select them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, month

from fetemart.functions.text import blank_to_null, default_if_null
from fetemart.operators.correlation import correlate
from fetemart.operators.dedup import first_per_key
from fetemart.operators.encoding import ordinal_encode, standardise
from fetemart.sources.schemas import COMPETITOR, EVENT, REVIEW
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets


def build_review_features(sheets: Sheets) -> DataFrame:
    """Return each review's rating, title length and description length. Blank values yield null."""
    features = sheets.typed(REVIEW).select(
        "row_no",
        "bk_comment",
        length(blank_to_null("title")).alias("title_length"),
        "rating",
        length(blank_to_null("description")).alias("description_length"),
    )
    return first_per_key(features, "bk_comment").drop("row_no")


def imputation_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate review description lengths and competitor prices with their candidate predictors."""
    sheets = Sheets.exported(spark, source_dir)
    review_corr = correlate(
        build_review_features(sheets),
        [("description_length", name) for name in ("title_length", "rating")],
    )
    score_cols = ("rating_stars", "value_money")
    listing_corr = correlate(
        sheets.first(COMPETITOR), [("starting_price", name) for name in score_cols]
    )
    return review_corr.unionByName(listing_corr).withColumnsRenamed(
        {"first": "target", "second": "predictor"}
    )


def event_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build model features for each event: ordinal and one-hot encoded type, month and standardised budget."""
    latest_events = Sheets.exported(spark, source_dir).last(EVENT)
    event_type = default_if_null("type", "nan").alias("type")
    event_month = month("event_date").alias("event_month")
    events = materialize(
        latest_events.select("row_no", "id_event", event_type, event_month, "budget")
    )
    encoded_df = ordinal_encode(
        standardise(events, "budget", "budget_z"),
        "type",
        "type_code",
        one_hot="type_one_hot",
    )
    return encoded_df.select(
        "id_event", "type_code", "type_one_hot", "event_month", "budget_z"
    )
