"""Tests for incremental warehouse loads: upserts, reruns, restarts and merges."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fetemart.cli import main
from fetemart.models.text_classifier import TextClassifier
from fetemart.plans.warehouse import (
    dimension_jobs,
    dimensions,
    fact_jobs,
    fact_merge,
    facts,
    sql,
)
from fetemart.plans.warehouse.full_run import (
    load_warehouse,
    star_constraint_audit,
    warehouse_load,
)
from fetemart.plans.warehouse.imputed import warehouse_imputed_load
from fetemart.plans.warehouse.integrity import IntegrityError, enforce_constraints
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_matched_bookings,
    query_duckdb,
    make_sheet_table,
    get_file_mtimes,
    write_exports,
)


def test_upsert_preserves_keys_and_absent_members_and_continues_key_sequence(
    spark, tmp_path
):
    first = write_exports(
        tmp_path / "a",
        stg_provider=[{"id_provider": "9", "city": "Aby"}, {"id_provider": "4"}],
    )
    second = write_exports(
        tmp_path / "b",
        stg_provider=[{"id_provider": "7", "city": "Bex"}, {"id_provider": " 9"}],
    )
    for source in (first, second, second):
        provider_df = dimension_jobs.dim_provider_load(
            spark, source, f"{tmp_path}/warehouse"
        )
    members = provider_df.select("provider_sk", "id_provider", "city").collect()
    assert sorted(members) == [(1, 9, None), (2, 4, None), (3, 7, "Bex")]


def test_service_titles_are_predicted_on_insert_and_never_updated(spark, tmp_path):
    def make_services(*rows):
        return [dict(zip(("id_service", "description", "title"), row)) for row in rows]

    initial_rows = make_services(
        ("1", "sweet cake", "Pastry"),
        ("2", "loud band", "Music"),
        ("3", "LOUD", " "),
        ("3", "cake", "Pastry"),
    )
    incremental_rows = make_services(("3", "a tent", "Tents"), ("4", "tent", None))
    for name, rows in (("a", initial_rows), ("b", incremental_rows)):
        source = write_exports(tmp_path / name, stg_service=rows)
        service_df = dimension_jobs.dim_service_load(
            spark, source, f"{tmp_path}/warehouse"
        )
    assert sorted(service_df.collect()) == [
        (1, 1, "sweet cake", "Pastry", "Pastry", False),
        (2, 2, "loud band", "Music", "Music", False),
        (3, 3, "a tent", None, "Music", True),
        (4, 4, "tent", None, "Tents", True),
    ]


@pytest.mark.parametrize(
    "job", [dimension_jobs.dim_date_load, dimension_jobs.dim_event_incremental_upsert]
)
def test_dimension_load_is_idempotent(spark, exports, tmp_path, job):
    first_df, rerun_df = (
        job(spark, exports["awkward"], str(tmp_path)).drop("change") for _ in range(2)
    )
    assert_same_rows(rerun_df, first_df)


def test_resumed_load_skips_completed_stages_and_enforces_constraints(
    spark, exports, tmp_path
):
    source = exports["awkward"]
    load_warehouse(
        Sheets.exported(spark, source),
        Store(spark, str(tmp_path)),
        stop_after="dimensions",
    )
    partial_mtimes = get_file_mtimes(tmp_path)
    assert not (tmp_path / "fact").exists()

    warehouse_load(spark, source, str(tmp_path))
    final_mtimes = get_file_mtimes(tmp_path)
    modified = {
        path.relative_to(tmp_path).parts[0]
        for path, _ in final_mtimes.items() ^ partial_mtimes.items()
    }
    assert modified == {"fact", "constraint_report"}
    warehouse_load(spark, source, str(tmp_path))
    assert get_file_mtimes(tmp_path) == final_mtimes

    warehouse = Store(spark, str(tmp_path))
    fact_df = facts.read_fact(facts.STRICT, warehouse).select(*facts.COLUMNS)
    assert_same_rows(
        fact_df, query_duckdb(connect_duckdb(source), sql.FACT_LOAD_STRICT_SQL)
    )

    single_provider_df = warehouse.read("dim_provider").where(col("provider_sk") == 1)
    warehouse.table("dim_provider").replace(
        single_provider_df.union(single_provider_df)
    )
    with pytest.raises(IntegrityError) as exc_info:
        enforce_constraints(facts.STRICT, [dimensions.PROVIDER], warehouse)
    assert "dim_provider.id_provider: 2 rows" in str(
        exc_info.value
    ) and "fact.provider_sk" in str(exc_info.value)


@pytest.mark.parametrize(
    "dimension", dimensions.ALL, ids=lambda dimension: dimension.name
)
def test_dimension_reads_only_declared_sources(spark, exports, dimension):
    sheets = Sheets.exported(spark, exports["empty"])
    accessed = set()
    dimension.members(
        Sheets(
            spark,
            lambda sheet: accessed.add(sheet) or sheets.raw(sheet),
            sheets.fingerprint,
        )
    )
    assert accessed == set(dimension.sources)


@pytest.mark.parametrize(
    ("load", "own_tables"),
    [
        (load_warehouse, {"stg_evaluation", "constraint_report"}),
        (fact_merge.merge_fact, {fact_merge.CHANGES_TABLE, fact_merge.RECEIPT_TABLE}),
    ],
)
def test_changed_sheet_rewrites_only_downstream_tables(
    spark, tmp_path, load, own_tables
):
    rows = make_matched_bookings(days=2)
    output = tmp_path / "out"
    source = write_exports(tmp_path / "in", **rows)
    load(Sheets.exported(spark, source), Store(spark, str(output)))
    before = get_file_mtimes(output)

    evaluations = [
        *rows["stg_evaluation"],
        {"id_evaluation": "9", "id_reservation": "1", "rating": "4"},
    ]
    pq.write_table(
        make_sheet_table("stg_evaluation", evaluations),
        f"{source}/stg_evaluation.parquet",
    )
    load(Sheets.exported(spark, source), Store(spark, str(output)))
    modified = {
        path.relative_to(output).parts[0]
        for path, _ in get_file_mtimes(output).items() ^ before.items()
    }
    assert modified == {"dim_evaluation", "fact", *own_tables}
    assert dict(
        Store(spark, str(output))
        .read("fact")
        .select("id_reservation", "rating")
        .collect()
    ) == {0: 0, 1: 4}


def test_merge_preserves_surrogate_keys_and_recovers_from_interruption(
    spark, exports, monkeypatch
):
    sheets = Sheets.exported(spark, exports["awkward"])
    warehouse = Store(spark)

    def get_surrogate_keys() -> dict:
        return {
            (dimension.name, key): surrogate
            for dimension in facts.STAR_DIMENSIONS
            for key, surrogate in warehouse.read(dimension.name)
            .select(dimension.key, dimension.surrogate)
            .collect()
        }

    def raise_interrupted(*args):
        raise InterruptedError

    facts.load_fact(
        facts.STRICT, sheets.delivered_before(DEFAULT_SPLIT_DATE), warehouse
    )
    initial_keys = get_surrogate_keys()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_merge, "apply_changes", raise_interrupted)
        fact_merge.merge_fact(sheets, warehouse)
    merged_df = fact_merge.merge_fact(sheets, warehouse)

    assert all(
        initial_keys.get(member, surrogate) == surrogate
        for member, surrogate in get_surrogate_keys().items()
    )
    columns = ["id_reservation", *facts.DATE_ROLES, *facts.MEASURES]
    expected = query_duckdb(
        connect_duckdb(exports["awkward"]), sql.FACT_LOAD_STRICT_SQL
    )
    assert_same_rows(merged_df.select(columns), expected.select(columns))
    assert sorted(fact_merge.merge_fact(sheets, warehouse).inputFiles()) == sorted(
        merged_df.inputFiles()
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_revenue_star_schema_satisfies_all_constraints(result, folder):
    audit = result(star_constraint_audit, folder).to_pandas()
    assert audit.constraint_type.value_counts().to_dict() == {
        "foreign key": 16,
        "unique": 13,
    }
    assert (audit.checked_rows > 0).all() and not audit.violating_rows.any()


def test_cli_lists_jobs_and_writes_result(spark, exports, tmp_path, capsys):
    main([])
    assert "dim_location_load" in capsys.readouterr().out
    main(["dim_location_load", exports["awkward"], "--output-dir", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read("results/dim_location_load"), store.read("dim_location")
    )


def test_fact_load_dimensions_match_standalone_loads_with_or_without_output_dir(
    spark, result, exports, tmp_path
):
    for warehouse in (Store(spark), Store(spark, str(tmp_path))):
        facts.load_fact(
            facts.STRICT, Sheets.exported(spark, exports["sample"]), warehouse
        )
        for dimension in facts.STAR_DIMENSIONS:
            expected = result(getattr(dimension_jobs, f"{dimension.name}_load"))
            assert_same_rows(warehouse.read(dimension.name), expected)


def test_title_model_is_not_trained_when_new_services_have_titles(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"id_service": "1", "description": "cake", "title": "Pastry"},
        {"id_service": "2", "description": "tart"},
    ]
    dimension_jobs.dim_service_load(
        spark, write_exports(tmp_path / "a", stg_service=rows), f"{tmp_path}/out"
    )
    monkeypatch.delattr(TextClassifier, "fit")
    updated_source = write_exports(
        tmp_path / "b", stg_service=[*rows, {"id_service": "3", "title": "Music"}]
    )
    service_df = dimension_jobs.dim_service_load(
        spark, updated_source, f"{tmp_path}/out"
    )
    assert [row.title for row in sorted(service_df.collect())] == [
        "Pastry",
        "Pastry",
        "Music",
    ]


def test_imputed_values_propagate_to_fact_and_rerun_writes_nothing(spark, tmp_path):
    rows = make_matched_bookings(days=3)
    rows["stg_event"].append({"id_event": "2", "budget": "800.50"})
    rows["stg_service"].append(
        {
            "id_service": "2",
            "id_provider": "1",
            "price": "0",
            "description": "a",
            "title": "Band",
        }
    )
    rows["stg_reservation"][2]["id_service"] = "2"
    source = write_exports(tmp_path / "in", **rows)
    output = tmp_path / "out"
    loaded_rows = sorted(warehouse_imputed_load(spark, source, str(output)).collect())
    expected = [
        (0, 0, 800.5, is_imputed, True, "Band", "Unknown")
        for is_imputed in (True, True, False)
    ]
    assert [row[4:] for row in loaded_rows] == expected
    assert {path.name for path in output.glob("dim_*")} == {
        dimension.name for dimension in dimensions.ALL
    }
    assert len(list(output.glob("*_completed"))) == 8

    mtimes = get_file_mtimes(output)
    assert (
        sorted(warehouse_imputed_load(spark, source, str(output)).collect())
        == loaded_rows
    )
    assert get_file_mtimes(output) == mtimes


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_imputation_changes_only_missing_fact_values(result, folder):
    base = (
        result(fact_jobs.fact_incremental_merge, folder)
        .to_pandas()
        .query("change != 'deleted'")
    )
    rows = (
        result(warehouse_imputed_load, folder)
        .to_pandas()
        .merge(base, "outer", facts.GRAIN, suffixes=("", "_was"))
    )
    assert (rows.final_price == rows.final_price_was).all()
    for measure in ("price", "budget"):
        original = rows[f"{measure}_was"]
        is_imputed = rows[f"{measure}_imputed"]
        assert is_imputed.any() and (original[is_imputed] == 0).all()
        assert ((rows[measure] != original) == is_imputed).all()


def test_imputed_report_joins_titles_after_shuffle_by_event(
    large_table_spark, tmp_path
):
    report_df = warehouse_imputed_load(
        large_table_spark, write_exports(tmp_path, **make_matched_bookings(days=1))
    )
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join LeftOuter, \(+(\w+)#", plan) == [
        "provider_sk",
        "id_service",
        "id_event",
    ]
