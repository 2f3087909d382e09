"""Tests for the imputation jobs, using brute-force references and holdout accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, expr, format_string

from fetemart.models import neighbours
from fetemart.models.chained import impute_chained_equations
from fetemart.models.forests import Forest
from fetemart.models.text_classifier import TextClassifier
from fetemart.plans.imputation import fills, methods, policy, sql
from fetemart.plans.warehouse.dimension_jobs import dim_service_load
from fetemart.plans.warehouse.sql import GIVEN_SERVICES_SQL
from fetemart.sources.delimited import PIPE_DELIMITED
from fetemart.sources.schemas import COMPETITOR, EVENT, PROVIDER, REVIEW
from fetemart.sources.store import Store
from tests.support import assert_same_rows, connect_duckdb, query_duckdb, write_exports

FOLDERS = ["sample", "awkward"]


def impute_chained_reference(values: np.ndarray) -> np.ndarray:
    missing, imputed = np.isnan(values), values.copy()
    observed_cols = np.flatnonzero(~missing.all(axis=0)).tolist()
    for target in observed_cols:
        imputed[missing[:, target], target] = np.nanmean(values[:, target])
    for target in observed_cols * 10:
        observed = ~missing[:, target]
        predictors = imputed[:, [i for i in observed_cols if i != target]]
        centred = predictors - predictors[observed].mean(axis=0)
        intercept = imputed[observed, target].mean()
        coefficients = np.linalg.lstsq(
            centred[observed], imputed[observed, target] - intercept, rcond=1e-9
        )[0]
        imputed[~observed, target] = intercept + centred[~observed] @ coefficients
    return imputed


@pytest.mark.parametrize("folder", FOLDERS)
def test_chained_review_imputation_matches_numpy_reference(result, expected, folder):
    original = (
        expected(sql.REVIEW_VARIABLES_SQL, folder).set_index("bk_comment").astype(float)
    )
    imputed = (
        result(fills.impute_review_chained, folder)
        .to_pandas()
        .set_index("bk_comment")
        .loc[original.index]
    )
    np.testing.assert_allclose(
        imputed.iloc[:, :3], impute_chained_reference(original.to_numpy()), rtol=1e-9
    )
    assert (imputed.missing_values == original.isna().sum(axis=1)).all()


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 2, 5), (2, 4, 1), (3, 6, 9), (4, 1, None)],
        [(7, 7, 1), (7, 7, 3), (7, None, 2), (9, 7, None)],
        [(1, None, 2), (2, None, 5), (4, None, None), (None, None, None)],
        [(1, None, None), (None, 2, None), (None, None, 3)],
    ],
    ids=["collinear", "constant", "never observed", "never together"],
)
def test_chained_imputation_handles_degenerate_variables(spark, rows):
    imputed_df = impute_chained_equations(
        spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"]
    )
    np.testing.assert_allclose(
        np.array(imputed_df.collect(), float),
        impute_chained_reference(np.array(rows, float)),
    )


@pytest.mark.parametrize(
    "layout", ["two far clusters", "wild outliers", "few donors", "all alike"]
)
def test_knn_matches_brute_force_and_imputes_only_price(spark, tmp_path, layout):
    rng = random.Random(layout)

    def make_listing(index: int) -> dict:
        has_price = index < 3 if layout == "few donors" else index % 3 > 0

        def generate_score() -> str | None:
            if rng.random() < 0.25:
                return None
            if layout == "wild outliers" and rng.random() < 0.02:
                return rng.choice(["9999999999", "-9999999999"])
            offset = 500 if layout == "two far clusters" and has_price else 0
            return "3" if layout == "all alike" else f"{offset + rng.uniform(1, 5):.2f}"

        scores = {
            name: generate_score()
            for name in ("rating_stars", "value_money", "functionality")
        }
        return {
            "starting_price": f" {rng.randint(1, 99)}" if has_price else "ask",
            "brand_name": "a|b",
            **scores,
        }

    listings = [make_listing(index) for index in range(300)]
    input_dir = write_exports(tmp_path / "in", stg_competitor=listings)
    imputed_df = fills.impute_competitor_price_knn(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(
        imputed_df,
        query_duckdb(connect_duckdb(input_dir), sql.IMPUTE_COMPETITOR_PRICE_KNN_SQL),
    )

    exported = sorted(
        PIPE_DELIMITED.read(
            spark, f"{tmp_path}/out/competitor_completed/000001", COMPETITOR.schema
        ).collect()
    )
    for original, row in zip(listings, exported, strict=True):
        assert all(
            (row[name] == value) != (value == "ask") for name, value in original.items()
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_knn_donors_are_within_distance_tolerance(result, expected, folder):
    donors_by_row = dict(
        list(expected(sql.RANKED_DONORS_SQL, folder).groupby("row_no"))
    )
    for row in result(fills.impute_competitor_price_approx, folder).to_pylist():
        if row["row_no"] not in donors_by_row:
            assert row["donor_row_nos"] == []
            continue
        donors = donors_by_row[row["row_no"]].set_index("donor_row_no")
        selected = donors.loc[row["donor_row_nos"]]
        assert row["donor_count"] == selected.index.nunique() == min(5, len(donors))
        assert selected.place.is_monotonic_increasing
        assert selected.distance.max() <= 1.1 * donors.distance[donors.place <= 5].max()
        weights = (
            selected.distance == 0
            if selected.distance.min() == 0
            else 1 / selected.distance
        )
        assert row["starting_price"] == pytest.approx(
            np.average(selected.price, weights=weights)
        )


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    ("job", "target", "features", "tolerance"),
    [
        (fills.impute_event_budget_forest, "budget", sql.BUDGET_FEATURES_SQL, 1.02),
        (fills.impute_service_price_forest, "price", sql.LIST_PRICE_FEATURES_SQL, 1.05),
    ],
    ids=["budget", "price"],
)
def test_forest_matches_group_mean_baseline_and_preserves_observed_values(
    result, expected, folder, job, target, features, tolerance
):
    pdf = result(job, folder).to_pandas().merge(expected(features, folder), how="outer")
    pdf["given"] = pdf[f"given_{target}"].astype(float)
    group_means = pdf.groupby("main", dropna=False).given.transform("mean")
    assert ((pdf.given - pdf.estimate) ** 2).sum() <= tolerance * (
        (pdf.given - group_means) ** 2
    ).sum()
    assert pdf.estimate.between(pdf.given.min(), pdf.given.max()).all()
    assert (pdf.groupby(["main", "other"], dropna=False).estimate.nunique() == 1).all()
    assert (pdf[target] == pdf.given.fillna(pdf.estimate)).all() and (
        pdf.imputed == pdf.given.isna()
    ).all()


@pytest.mark.parametrize(("folder", "accuracy"), [("sample", 0.5), ("large", 0.75)])
def test_title_model_is_accurate_on_held_out_services(result, folder, accuracy):
    predictions = result(fills.impute_service_title, folder).to_pandas()
    labelled = predictions[predictions.given_title.notna()]
    training = labelled[~labelled.is_test]
    test = predictions[predictions.is_test]
    assert 0.15 <= len(test) / len(labelled) <= 0.25
    assert (test.predicted_title == test.given_title).mean() >= accuracy
    assert predictions.predicted_title.isin(training.given_title).all()
    assert predictions.confidence.between(0, 1, inclusive="right").all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_dimension_imputes_only_missing_titles(result, expected, folder):
    dim_service = result(dim_service_load, folder)
    assert_same_rows(
        dim_service.drop_columns(["title", "title_predicted"]),
        expected(GIVEN_SERVICES_SQL, folder),
    )
    pdf = dim_service.to_pandas()
    assert ((pdf.title == pdf.given_title) != pdf.title_predicted).all()
    assert pdf.title.isin(pdf.given_title.dropna()).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_policy_imputes_missing_values_and_preserves_observed_values(
    result, expected, folder
):
    audit = result(policy.imputation_policy_run, folder).to_pandas()
    assert len(audit) == 12 and not audit.altered_cells.any()
    assert (
        audit.missing_after == audit.missing_before.where(audit.method == "none", 0)
    ).all()
    missing_counts = expected(sql.POLICY_GAPS_SQL, folder)
    assert_same_rows(audit[missing_counts.columns], missing_counts)


def test_custom_policy_fills_constants_and_leaves_values_missing_without_training_data(
    spark, tmp_path
):
    input_dir = write_exports(
        tmp_path / "in",
        stg_provider=[{"city": " "}, {"city": "Aby "}],
        stg_event=[{"budget": "n/a"}],
        stg_review=[{}],
    )
    rules = [
        policy.ImputationRule(PROVIDER, "city", policy.constant("Nowhere")),
        policy.ImputationRule(EVENT, "budget", policy.forest(methods.estimate_budgets)),
        policy.ImputationRule(REVIEW, "title", policy.MODE),
    ]
    audit_df = policy.imputation_policy_run(spark, input_dir, f"{tmp_path}/out", rules)
    assert {row.column_name: row.missing_after for row in audit_df.collect()} == {
        "city": 0,
        "budget": 1,
        "title": 1,
    }
    imputed_df = Store(spark, f"{tmp_path}/out").read("stg_provider_completed")
    assert [row.city for row in sorted(imputed_df.collect())] == ["Nowhere", "Aby "]


def test_knn_search_scales_subquadratically_on_separate_clusters(spark, monkeypatch):
    original_meet = neighbours._FeatureSpace.meet
    pair_counts = []

    def count_candidate_pairs(*args):
        pairs_df = original_meet(*args)
        pair_counts[-1] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(neighbours._FeatureSpace, "meet", count_candidate_pairs)
    for cluster_size, tolerance in (
        (2000, 1),
        (4000, 1),
        (4000, fills.NEIGHBOUR_SLACK),
    ):
        scores = (
            f"1 + 2.5 * (id % 2) + pmod(xxhash64(id, '{name}'), 151) / 100 AS {name}"
            for name in "abc"
        )
        df = spark.range(2 * cluster_size).selectExpr(
            "id AS row_no", "IF(id % 2 = 1, id, NULL) AS price", *scores
        )
        pair_counts.append(0)
        neighbours.estimate_with_knn(df, "price", list("abc"), tolerance)
    small_count, large_count, approx_count = pair_counts
    assert (
        large_count < 3 * small_count
        and large_count < 4000**2 / 8
        and approx_count < large_count
    )


def test_classifier_predicts_title_from_single_rare_token(spark):
    common_tokens = expr(
        "array_join(transform(sequence(1, 30), n -> 'w' || pmod(xxhash64(id, n), 3000)), ' ')"
    )
    text = concat_ws(" ", common_tokens, format_string("rare%d", "id"))
    train_df = spark.range(600).select(
        text.alias("text"), format_string("title %d", "id").alias("title")
    )
    test_df = spark.createDataFrame([(f"RARE{i}",) for i in range(600)], "text string")
    predictions = (
        TextClassifier.fit(train_df, "text", "title").predict(test_df, "text").collect()
    )
    # With 3,600 distinct tokens, expect hash collisions for about two of the rare ones.
    assert (
        sum(row.predicted != row.text.replace("RARE", "title ") for row in predictions)
        <= 4
    )


@pytest.mark.parametrize("count", [2, 8])
def test_forest_on_small_dataset_has_distinct_trees_and_ignores_empty_trees(
    spark, count
):
    df = spark.range(count).selectExpr("id AS x", "1000 + id AS y")
    forest = Forest.fit(df, "y", ["x"])
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in forest.model.trees})
        > count
    )
    predictions = [
        row.estimate for row in sorted(forest.predict(df, "estimate").collect())
    ]
    assert 1000 < predictions[0] < predictions[
        -1
    ] < 1000 + count - 1 and predictions == sorted(predictions)
