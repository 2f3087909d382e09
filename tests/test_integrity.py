"""Tests for the key constraint checks on small persisted star schemas."""

from dataclasses import replace

from fetemart.plans.warehouse import dimensions, facts, integrity
from fetemart.sources.store import Store

FACT = replace(facts.KEYS, dimensions=[dimensions.EVENT])


def run_integrity_audit(spark, warehouse_dir, foreign_keys, events, categories):
    warehouse = Store(spark, str(warehouse_dir))
    warehouse.table(FACT.name).replace(
        spark.createDataFrame(zip(foreign_keys), "event_sk bigint")
    )
    warehouse.table("dim_event").replace(
        spark.createDataFrame(events, "event_sk bigint, id_event bigint")
    )
    warehouse.table("dim_category").replace(
        spark.createDataFrame(zip(categories), "id_category string")
    )
    report_df = integrity.check_constraints(
        FACT, [dimensions.EVENT, dimensions.CATEGORY], warehouse
    )
    return {
        row.column_name: (row.checked_rows, row.violating_rows)
        for row in report_df.collect()
    }


def test_valid_star_schema_skips_per_key_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(integrity, "_violating_rows")
    counts = run_integrity_audit(
        spark,
        tmp_path,
        [1, 63, 63, 64, None],
        [(1, -1), (63, 63), (64, 2**62)],
        ["a", "A", ""],
    )
    assert counts == {"event_sk": (4, 0), "id_event": (3, 0), "id_category": (3, 0)}


def test_orphaned_duplicate_and_null_keys_are_counted_exactly(spark, tmp_path):
    events = [(1, 5), (2, 5), (3, 69), (4, None)]
    counts = run_integrity_audit(
        spark, tmp_path, [1, 63, 63, 65, None], events, ["a", "a", "b", None]
    )
    assert counts == {"event_sk": (4, 3), "id_event": (4, 3), "id_category": (4, 3)}
