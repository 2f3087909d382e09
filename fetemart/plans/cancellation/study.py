"""Cancellation study: split reservations into equal-sized buckets and compare models on the bucket features."""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    least,
    lit,
    rank,
    row_number,
    when,
    xxhash64,
)

from fetemart.functions import errors
from fetemart.functions.arithmetic import equal_width_bin, zero_if_null, integer_divide
from fetemart.functions.dates import month_features
from fetemart.models.forests import SEED, Forest
from fetemart.models.period_regressors import fit_each, gradient_boosting, least_squares
from fetemart.operators.correlation import correlate
from fetemart.operators.dedup import first_per_key
from fetemart.operators.frames import union_all, with_group_aggregates
from fetemart.operators.lookup import lookup
from fetemart.operators.numbering import number_rows
from fetemart.operators.quantiles import median
from fetemart.operators.series import Series
from fetemart.plans import entities
from fetemart.plans.cancellation.features import (
    FEATURES,
    build_period_aggregates,
    build_rate_lags,
)
from fetemart.session import run_concurrently
from fetemart.sources.schemas import SERVICE
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets

NUM_BUCKETS = 48
ACCEPTABLE_R2 = 0.30
RESIDUAL_BINS = 10

# Candidate models in tie-break order, and the random forest grid as (num_trees, max_depth) pairs.
MODELS = ("linear", "ridge", "random_forest", "gradient_boosting")
COMPARISON_NUM_TREES = 200
FOREST_PARAM_GRID = ((100, 3), (200, 5), (300, None))


def build_bucket_features(sheets: Sheets) -> DataFrame:
    """Build features for 48 equal-sized buckets of reservations, in arrival order.

    The first two buckets are dropped because their lags are incomplete, and the last takes the remainder.
    The result is empty unless every bucket has at least two reservations.
    """
    raw_df = entities.reservation_rows(sheets)
    flagged_df = raw_df.withColumns(
        {status: col("status") == status for status in ("confirmed", "pending")}
    )
    prices_df = sheets.last(SERVICE).select("id_service", "price")
    enriched_df = lookup(
        first_per_key(flagged_df, "id_reservation"),
        prices_df,
        "id_service",
        keyed_like=raw_df,
    )
    reservations_df = materialize(
        enriched_df.select("row_no", "cancelled", "confirmed", "pending", "price")
    )
    median_price = lit(median(reservations_df, "price") or 0.0).cast("decimal(13,3)")

    bucket_size = integer_divide(col("total"), lit(NUM_BUCKETS))
    bucket = least(
        integer_divide(col("number"), bucket_size), lit(NUM_BUCKETS - 1)
    ).cast("int")
    return (
        number_rows(reservations_df, "row_no", "number", start=0, total="total")
        .filter(bucket_size >= 2)
        .withColumn("price", coalesce("price", median_price))
        .groupBy(bucket.alias("bucket"))
        .agg(
            *build_period_aggregates(),
            count_if("confirmed").alias("confirmed"),
            count_if("pending").alias("pending"),
        )
        .withColumns(
            {
                **month_features(col("bucket") % 12 + 1),
                **build_rate_lags(Series(period="bucket")),
            }
        )
        .filter(col("bucket") >= 2)
        .select(
            "bucket",
            "total_reservations",
            col("cancelled_count").alias("cancelled"),
            "confirmed",
            "pending",
            "cancellation_rate",
            (col("confirmed") / col("total_reservations")).alias("confirmation_rate"),
            *(name for name in FEATURES if name != "total_reservations"),
        )
    )


def _train_test_split_buckets(
    spark: SparkSession, source_dir: str, label: Column
) -> DataFrame:
    """Return the bucket features with a seeded random 20% of buckets, rounded up, flagged as ``is_test``."""
    random_rank = row_number().over(Window.orderBy(xxhash64("bucket", lit(SEED))))
    is_test = random_rank <= ceil(count("*").over(Window.partitionBy()) / 5)
    buckets_df = build_bucket_features(Sheets.exported(spark, source_dir))
    return materialize(
        buckets_df.select(
            "bucket", is_test.alias("is_test"), label.alias("actual"), *FEATURES
        )
    )


def _add_test_scores(
    predictions_df: DataFrame, model_col: str, tie_breaker: Column
) -> DataFrame:
    """Add each model's test metrics and flag the model with the highest R2 as ``is_best``."""
    actual = when(col("is_test"), col("actual"))
    predicted = col("predicted")
    metrics = {
        metric.__name__: metric(actual, predicted)
        for metric in (errors.r2, errors.rmse, errors.mae)
    }
    window = Window.orderBy(desc_nulls_last("r2"), tie_breaker)
    return with_group_aggregates(predictions_df, [model_col], metrics).withColumn(
        "is_best", rank().over(window) == 1
    )


def cancellation_bucket_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split reservations into 48 equal-sized buckets in arrival order and compute per-bucket features."""
    return build_bucket_features(Sheets.exported(spark, source_dir))


def cancellation_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and the target across buckets."""
    pairs = list(product(("cancellation_rate", *FEATURES), repeat=2))
    matrix_df = correlate(cancellation_bucket_features(spark, source_dir), pairs)
    return matrix_df.select(
        col("first").alias("feature_a"), col("second").alias("feature_b"), "correlation"
    )


def cancellation_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare linear, ridge, random forest and gradient boosting models on held-out buckets and flag the best."""
    buckets_df = _train_test_split_buckets(spark, source_dir, col("cancellation_rate"))
    forest = Forest.fit(
        buckets_df.filter(~col("is_test")), "actual", FEATURES, COMPARISON_NUM_TREES
    )
    regressors = {
        "linear": least_squares,
        "ridge": partial(least_squares, ridge=1.0),
        "gradient_boosting": gradient_boosting,
    }
    predictions_df = (
        forest.predict(
            buckets_df.withColumn("model", lit("random_forest")), "predicted"
        )
        .unionByName(fit_each(buckets_df, regressors, "actual", FEATURES))
        .select("model", "bucket", "is_test", "actual", "predicted")
    )
    scored_df = _add_test_scores(
        predictions_df, "model", array_position(lit(list(MODELS)), col("model"))
    )
    return scored_df.withColumn("acceptable", zero_if_null("r2") >= ACCEPTABLE_R2)


def cancellation_forest_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate three random forest configurations on the percentage rate, flag the best and bin their test residuals."""
    buckets_df = _train_test_split_buckets(
        spark, source_dir, 100 * col("cancellation_rate")
    )

    def fit_and_predict(params: tuple[int, int | None]) -> DataFrame:
        num_trees, max_depth = params
        forest = Forest.fit(
            buckets_df.filter(~col("is_test")), "actual", FEATURES, num_trees, max_depth
        )
        return forest.predict(buckets_df, "predicted").select(
            lit(num_trees).alias("trees"),
            lit(max_depth).cast("int").alias("max_depth"),
            "bucket",
            "is_test",
            "actual",
            "predicted",
            (col("actual") - col("predicted")).alias("residual"),
        )

    test_residual = when(col("is_test"), col("residual"))
    model_window = Window.partitionBy("trees")
    min_residual = F.min(test_residual).over(model_window)
    max_residual = F.max(test_residual).over(model_window)
    residual_bin = equal_width_bin(
        test_residual, min_residual, max_residual, RESIDUAL_BINS
    )
    binned_df = union_all(
        run_concurrently(spark, fit_and_predict, FOREST_PARAM_GRID)
    ).withColumn("residual_bin", residual_bin)
    return _add_test_scores(binned_df, "trees", col("trees"))
