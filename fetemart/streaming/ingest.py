"""Streaming ingestion jobs: typed staging, dimension upserts, and data quality scores.

Each ``keep_*`` function returns a stream writer that can be started with any trigger. The matching
``stream_*`` job backfills that stream from an export and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, least, when
from pyspark.sql.streaming import DataStreamWriter

from fetemart.functions.arithmetic import money_total
from fetemart.operators.dedup import deduplicate_by_row_no
from fetemart.operators.numbering import number_rows
from fetemart.plans.quality.scores import (
    QUALITY_THRESHOLD,
    build_cell_count_exprs,
    completeness,
    validity,
)
from fetemart.plans.staging.rejects import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    split_accepted_and_quarantined,
    validate_reservations,
)
from fetemart.plans.warehouse.dimensions import PERSONAL_FIELDS, build_personal_columns
from fetemart.session import run_concurrently
from fetemart.sources.schemas import BENEFICIARY, EVENT, RESERVATION
from fetemart.sources.scratch import cached
from fetemart.sources.sheets import Sheets, parse_sheet
from fetemart.sources.store import Store
from fetemart.streaming.landing import LandingZone, backfill, build_foreach_batch_writer
from fetemart.streaming.ledger import MergeOnReadTable, RunningTotals, append_idempotent
from fetemart.streaming.takeovers import capture_row_changes


def keep_reservations_staged(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Append each new reservation row to the typed staging table or the quarantine table.

    Rows are deduplicated on ``row_no`` using streaming state, so resent rows are dropped without reading the tables.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            outputs = split_accepted_and_quarantined(validated_df)
            run_concurrently(
                store.spark,
                lambda name: append_idempotent(
                    store.table(name), outputs[name], batch_id
                ),
                outputs,
            )

    deduplicated_df = deduplicate_by_row_no(landing.stream(RESERVATION))
    return build_foreach_batch_writer(
        validate_reservations(deduplicated_df),
        store,
        "reservation_staging",
        stage_batch,
    )


def stream_reservation_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reservations into the staging and quarantine tables, and count the rows of each per delivery."""
    store = backfill(
        Sheets.exported(spark, source_dir), [RESERVATION], keep_reservations_staged
    )
    is_accepted = isnull("error_code")
    return (
        store.read(ACCEPTED_TABLE)
        .unionByName(store.read(QUARANTINE_TABLE), allowMissingColumns=True)
        .groupBy("drop_date")
        .agg(
            count_if(is_accepted).alias("accepted_rows"),
            count_if(~is_accepted).alias("rejected_rows"),
            money_total(when(is_accepted, col("final_price"))).alias("accepted_value"),
        )
    )


def get_beneficiary_dimension(store: Store) -> MergeOnReadTable:
    """Return the beneficiary dimension maintained by the stream."""
    return MergeOnReadTable(
        store.table("dim_beneficiary_live"),
        ["id_beneficiary"],
        frozen=["beneficiary_sk"],
    )


def keep_beneficiaries_current(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Upsert beneficiaries. New ones get the next surrogate keys; an older row never overwrites a newer one."""
    dimension = get_beneficiary_dimension(store)
    # Surrogate keys are contiguous, so the max key equals the member count. The count is written after the batch's rows.
    member_count = RunningTotals(
        store.table("dim_beneficiary_live_size"), (), "members", {}
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        max_key = (
            sum(row.members for row in member_count.totals.read().collect())
            if member_count.totals.exists()
            else 0
        )
        inserts_df, updates_df = (
            changes_df.filter(condition)
            .select("id_beneficiary", "now.*")
            .withColumnRenamed("row_no", "last_row_no")
            for condition in ("was IS NULL", "was IS NOT NULL")
        )
        keyed_inserts_df = number_rows(
            inserts_df, "last_row_no", "beneficiary_sk", max_key + 1
        )
        with cached(changes_df):
            dimension.record(
                keyed_inserts_df.unionByName(updates_df, allowMissingColumns=True),
                batch_id,
            )
            member_count.apply(changes_df, batch_id)

    parsed_df = parse_sheet(landing.stream(BENEFICIARY), BENEFICIARY).select(
        "id_beneficiary", "row_no", *build_personal_columns()
    )
    return build_foreach_batch_writer(
        capture_row_changes(parsed_df, "id_beneficiary", latest_wins=True),
        store,
        "beneficiary_upsert",
        upsert_batch,
    )


def stream_beneficiary_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream new and updated beneficiaries into the beneficiary dimension."""
    store = backfill(
        Sheets.exported(spark, source_dir), [BENEFICIARY], keep_beneficiaries_current
    )
    dimension_df = get_beneficiary_dimension(store).current()
    return dimension_df.select(
        "beneficiary_sk", "id_beneficiary", "last_row_no", *PERSONAL_FIELDS
    )


def get_quality_score_table(store: Store) -> MergeOnReadTable:
    """Return the quality score table maintained by the stream."""
    return MergeOnReadTable(store.table("event_delivery_scores"), ["drop_date"])


def keep_deliveries_scored(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Score each delivery of events, even if it spans micro-batches. The state is a few counters per day."""
    scores_df = (
        landing.stream(EVENT)
        .selectExpr("drop_date", *build_cell_count_exprs(list(EVENT.columns)))
        .groupBy("drop_date")
        .agg(count("*").alias("total_rows"), completeness(), validity())
        .withColumn("alert", least("completeness", "validity") < QUALITY_THRESHOLD)
    )
    return build_foreach_batch_writer(
        scores_df, store, "quality_monitor", get_quality_score_table(store).record
    )


def stream_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each daily delivery of events as it arrives, and flag those under the 95% threshold."""
    return get_quality_score_table(
        backfill(Sheets.exported(spark, source_dir), [EVENT], keep_deliveries_scored)
    ).current()
