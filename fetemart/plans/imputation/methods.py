"""Imputation models for the marketplace. Each operates on the typed rows of one sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, month, when

from fetemart.functions.arithmetic import most_frequent
from fetemart.functions.parsing import NUMBER_TYPE, keep_text
from fetemart.functions.text import blank_to_null, is_blank, remove_quotes
from fetemart.models.forests import fit_predict_forest
from fetemart.models.neighbours import estimate_with_knn
from fetemart.operators.dedup import deduplicate_by_row_no
from fetemart.sources.schemas import LOAD_COLUMNS, Sheet
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import parse_sheet

COMPETITOR_SCORES = ("rating_stars", "value_money", "functionality")


def with_raw_cells(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse raw rows into typed columns, keeping the original values in ``_raw`` for ``fill_missing_cells``."""
    return parse_sheet(raw_df, sheet, keep_raw="_raw")


def is_missing(sheet: Sheet, column: str) -> Column:
    """Check whether a raw value is blank or, for a typed column, fails to parse."""
    parser = sheet.columns[column]
    return is_blank(column) if parser is keep_text else parser(column).isNull()


def fill_missing_cells(estimates: DataFrame, sheet: Sheet, column: str) -> DataFrame:
    """Return the raw rows with missing values in ``column`` replaced by ``estimate`` and all others unchanged."""
    estimate = (
        col("estimate")
        if sheet.columns[column] is keep_text
        else col("estimate").cast(NUMBER_TYPE)
    )
    imputed_col = coalesce(
        when(is_missing(sheet, column), estimate.cast("string")), column
    )
    return (
        estimates.select(*LOAD_COLUMNS, "_raw.*", "estimate")
        .withColumn(column, imputed_col)
        .drop("estimate")
    )


def estimate_budgets(events: DataFrame) -> DataFrame:
    """Add ``event_month`` and a budget ``estimate`` predicted from event month and type."""
    events_with_month = events.withColumn("event_month", month("event_date"))
    return fit_predict_forest(
        events_with_month, "budget", categories=["type"], numbers=["event_month"]
    )


def estimate_list_prices(services: DataFrame) -> DataFrame:
    """Add a price ``estimate`` predicted from subcategory and title. Blank feature values are treated as null."""
    features = {f"_{name}": blank_to_null(name) for name in ("id_subcategory", "title")}
    return fit_predict_forest(
        services.withColumns(features), "price", categories=list(features)
    ).drop(*features)


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return the price and scores of each competitor listing, deduplicated by ``row_no``."""
    return materialize(
        deduplicate_by_row_no(
            listings.select("row_no", "starting_price", *COMPETITOR_SCORES)
        )
    )


def estimate_starting_prices(listings: DataFrame, slack: float = 1.0) -> DataFrame:
    """Return ``row_no``, ``donors`` and a KNN ``estimate`` for each unpriced listing. Expects deduplicated input."""
    return estimate_with_knn(listings, "starting_price", COMPETITOR_SCORES, slack)


def get_most_frequent_text(df: DataFrame, column: str) -> str | None:
    """Return the mode of a text column after removing quotes, or None if all values are blank."""
    value_counts = df.groupBy(
        blank_to_null(remove_quotes(column)).alias("text")
    ).count()
    return value_counts.agg(most_frequent("text", "count")).first()[0]
