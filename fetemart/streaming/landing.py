"""Streaming reads from landing zone directories, and backfills from an export."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fetemart.session import run_concurrently
from fetemart.sources.schemas import Sheet
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store

BACKFILL_PERIOD_STARTS = (date(2024, 1, 1), DEFAULT_SPLIT_DATE)

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives complete Parquet files, with one subdirectory per sheet."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def stream(self, sheet: Sheet) -> DataFrame:
        """Read the sheet's raw rows as a stream. Files are never skipped because of their age."""
        reader = self.spark.readStream.schema(sheet.schema).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{sheet.name}")

    def landed(self, sheet: Sheet) -> DataFrame:
        """Read the sheet's raw rows received so far as a batch DataFrame."""
        return self.spark.read.schema(sheet.schema).parquet(
            f"{self.folder}/{sheet.name}"
        )

    def deliver(self, sheet: Sheet, df: DataFrame) -> None:
        """Append the rows to the sheet's directory as new Parquet files."""
        df.write.parquet(f"{self.folder}/{sheet.name}", mode="append")


def build_foreach_batch_writer(
    df: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an unstarted stream writer that passes each micro-batch's new or changed rows to ``process_batch``.

    Checkpoints are saved in the store. After a failure Spark replays the unfinished batch with the
    same batch ID, so ``process_batch`` must be idempotent. State grows with the number of keys, so it
    is kept off-heap in RocksDB, unless the session configures its own state store provider.
    """
    for setting, value in _STATE_STORE_SETTINGS.items():
        df.sparkSession.conf.set(setting, df.sparkSession.conf.get(setting, value))
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{store.root}/_progress/{checkpoint_name}"
    )


def process_available(writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    sheets: Sheets,
    streamed_sheets: Sequence[Sheet],
    build_writer: Callable[[LandingZone, Store], DataStreamWriter],
) -> Store:
    """Replay exported sheets, unchanged, through a streaming job, and return a new store with its output.

    The deliveries are split into three periods, one micro-batch each. The query is stopped before the
    last period lands, then resumes from its checkpoint.
    """
    store = Store(sheets.spark)
    landing = LandingZone(sheets.spark, f"{store.root}/landing")
    second_start, third_start = BACKFILL_PERIOD_STARTS

    def deliver_period(period: Sheets) -> None:
        run_concurrently(
            sheets.spark,
            lambda sheet: landing.deliver(sheet, period.raw(sheet)),
            streamed_sheets,
        )

    deliver_period(sheets.delivered_before(second_start))
    writer = build_writer(landing, store)
    query = writer.start()
    try:
        query.processAllAvailable()
        deliver_period(
            sheets.delivered_since(second_start).delivered_before(third_start)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    deliver_period(sheets.delivered_since(third_start))
    process_available(writer)
    return store
