"""Load the warehouse from imputed sheets, so missing fact measures are estimated instead of defaulting to 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fetemart.operators.lookup import HotKeys, lookup
from fetemart.plans.imputation.policy import impute_and_store_sheets
from fetemart.plans.warehouse import dimensions, facts
from fetemart.plans.warehouse.loader import refresh_dimensions
from fetemart.sources.schemas import EVENT, SERVICE
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store


def warehouse_imputed_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the imputation policy to the sheets, then load all dimensions and the main fact from them.

    Returns the stored fact's prices and budgets with their imputation flags, plus the stored service title
    and provider email. A rerun on the same exports writes nothing. Analyse this warehouse with
    ``refresh_analytics``: a job that also takes the exports would reload it without the imputed values.
    """
    source_sheets = Sheets.exported(spark, source_dir)
    warehouse = Store(spark, output_dir)
    imputed_sheets = impute_and_store_sheets(
        source_sheets, warehouse, label=source_sheets.fingerprint()
    )
    refresh_dimensions(dimensions.ALL, imputed_sheets, warehouse)
    fact_df = facts.load_fact(facts.STRICT, imputed_sheets, warehouse)

    titles = warehouse.read(dimensions.SERVICE.name).selectExpr(
        "id_service", "title AS service_title"
    )
    # Join the text columns last so they go through as few shuffles as possible.
    lookup_tables = {
        "id_event": source_sheets.last(EVENT).selectExpr(
            "id_event", "budget IS NULL AS budget_imputed"
        ),
        "id_service": source_sheets.last(SERVICE).selectExpr(
            "id_service", "price IS NULL AS price_imputed"
        ),
        "provider_sk": warehouse.read(dimensions.PROVIDER.name).selectExpr(
            "provider_sk", "email AS provider_email"
        ),
    }
    lookup_tables["id_service"] = lookup_tables["id_service"].join(titles, "id_service")
    hot_keys = HotKeys(
        fact_df.select(*lookup_tables), {key: xxhash64(key) for key in lookup_tables}
    )
    for key, lookup_df in lookup_tables.items():
        fact_df = lookup(
            fact_df, lookup_df, key, spread_by=F.hash(*facts.GRAIN), keyed_like=hot_keys
        )
    imputation_columns = ("price", "budget", "price_imputed", "budget_imputed")
    return fact_df.select(
        *facts.GRAIN,
        "final_price",
        *imputation_columns,
        "service_title",
        "provider_email"
    )
