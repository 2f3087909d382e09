"""Change detection for sheets: find rows added since a load and verify that existing rows are unchanged.

A load manifest (``receipt``) records the maximum ``row_no`` and a row checksum per sheet and delivery.
Comparing the sheets against it takes a single scan, without parsing cells or shuffling source rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from fetemart.functions.arithmetic import to_wide_decimal
from fetemart.functions.text import fingerprint
from fetemart.operators.frames import union_all
from fetemart.sources.schemas import Sheet
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets, parse_sheet

_DELIVERY_KEY = ["sheet", "drop_date"]


class SheetChangeTracker:
    """Compares the tracked sheets against the manifest of a previous load, if any."""

    def __init__(
        self,
        sheets: Sheets,
        tracked_sheets: Sequence[Sheet],
        previous_manifest_df: DataFrame | None,
    ):
        self._sheets = sheets
        self._earlier = previous_manifest_df
        hashes_df = union_all(
            self._marked(sheet)
            .withColumn("hash", fingerprint(["row_no", *sheet.columns]))
            .drop(*sheet.columns)
            for sheet in tracked_sheets
        )
        self.receipt = materialize(
            hashes_df.groupBy(*_DELIVERY_KEY).agg(
                F.max("row_no").alias("last_row_no"),
                F.sum(to_wide_decimal("hash")).alias("checksum"),
                F.sum(when(col("known"), to_wide_decimal("hash"))).alias(
                    "known_checksum"
                ),
            )
        )

    def _marked(self, sheet: Sheet) -> DataFrame:
        df = self._sheets.raw(sheet).withColumn("sheet", lit(sheet.name))
        if self._earlier is None:
            return df.withColumn("known", lit(False))
        # Small enough to broadcast: a sheet has at most one delivery per day.
        offsets_df = broadcast(
            self._earlier.filter(col("sheet") == sheet.name).select(
                "drop_date", "last_row_no"
            )
        )
        return df.join(offsets_df, "drop_date", "left").withColumn(
            "known", expr("(row_no <= last_row_no) <=> true")
        )

    def only_added(self) -> bool:
        """Return whether a previous manifest exists and none of the rows it covers were updated or deleted."""
        if self._earlier is None:
            return False
        known_checksums_df = self.receipt.select(*_DELIVERY_KEY, "known_checksum")
        return (
            self._earlier.select(*_DELIVERY_KEY, "checksum")
            .subtract(known_checksums_df)
            .isEmpty()
        )

    def grown_sheets(self) -> set[str]:
        """Return the names of the sheets that have new rows."""
        changed_sheets_df = (
            self.receipt.filter("NOT checksum <=> known_checksum")
            .select("sheet")
            .distinct()
        )
        return {row.sheet for row in changed_sheets_df.collect()}

    def new_rows(self, sheet: Sheet) -> DataFrame:
        """Return the parsed rows not covered by the previous manifest."""
        return parse_sheet(self._marked(sheet).filter("NOT known"), sheet)

    def new_keys(self, sheet: Sheet) -> DataFrame:
        """Return the business keys that appear only in new rows."""
        keys_df = (
            self._marked(sheet)
            .groupBy(sheet.parsed_key().alias(sheet.key))
            .agg(F.max("known").alias("known"))
        )
        return keys_df.filter("NOT known").select(sheet.key)
