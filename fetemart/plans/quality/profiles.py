"""Data profiling: measure distributions and distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from fetemart.functions.dates import month_start, format_month
from fetemart.functions.parsing import NUMBER_TYPE
from fetemart.operators.frames import constant_rows, union_all
from fetemart.operators.quantiles import QUARTILES, summarize
from fetemart.plans import entities
from fetemart.sources.schemas import EVALUATION, EVENT, RESERVATION, SERVICE
from fetemart.sources.sheets import Sheets

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2**15 buckets have a standard error of 0.6%.
SKETCH_BITS = 15


def measure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles of final prices, budgets, list prices and ratings."""
    sheets = Sheets.exported(spark, source_dir)
    measure_sources = {
        "final_price": sheets.first(RESERVATION),
        "budget": sheets.last(EVENT),
        "price": sheets.last(SERVICE),
        "rating": sheets.last(EVALUATION),
    }
    values = union_all(
        df.select(
            lit(name).alias("measure"), col(name).cast(NUMBER_TYPE).alias("value")
        )
        for name, df in measure_sources.items()
    )
    measures = constant_rows(
        spark, explode(lit(list(measure_sources))).alias("measure")
    )
    summary = measures.join(
        summarize(values, "value", by=["measure"]), "measure", "left"
    )
    return summary.fillna(0, ["value_count", "missing_count", "distinct_values"])


def provider_price_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles of each provider's final prices with mergeable sketches."""
    sheets = Sheets.exported(spark, source_dir)
    service_providers = sheets.last(SERVICE).select("id_service", "id_provider")
    priced_reservations = entities.enrich_reservations(
        sheets, id_service=service_providers
    ).filter(isnotnull("id_provider") & isnotnull("final_price"))
    quartiles = percentile_approx(
        "final_price", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return priced_reservations.groupBy("id_provider").agg(
        count("*").alias("priced"),
        F.min("final_price").alias("min_price"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("final_price").alias("max_price"),
    )


def monthly_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct services, events and beneficiaries with reservations, per month and overall ('ALL')."""
    sheets = Sheets.exported(spark, source_dir)
    event_beneficiaries = sheets.last(EVENT).select("id_event", "id_beneficiary")
    reservations = entities.enrich_reservations(
        sheets, id_event=event_beneficiaries
    ).filter(isnotnull("ds"))
    id_columns = {
        "services": "id_service",
        "events": "id_event",
        "beneficiaries": "id_beneficiary",
    }
    sketches = reservations.groupBy(month_start("ds").alias("month")).agg(
        count("*").alias("reservations"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    estimates = sketches.rollup("month").agg(
        F.sum("reservations").alias("reservations"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns),
    )
    return estimates.withColumn("month", coalesce(format_month("month"), lit("ALL")))
