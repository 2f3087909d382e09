"""Policy-driven imputation, where a policy assigns an imputation method to each column.

Imputed sheets keep all their rows and remain raw text, so load jobs can read them in place of the source exports.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from fetemart.functions.text import UNKNOWN, fingerprint, is_blank
from fetemart.models.text_classifier import TextClassifier
from fetemart.operators.frames import (
    constant_rows,
    inline_constants,
    inline_records,
    union_all,
)
from fetemart.operators.lookup import lookup
from fetemart.plans.imputation import methods
from fetemart.session import run_concurrently
from fetemart.sources.schemas import (
    BENEFICIARY,
    COMPETITOR,
    COMPLAINT,
    EVALUATION,
    EVENT,
    PROVIDER,
    REVIEW,
    SERVICE,
    Sheet,
)
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store


@dataclass(frozen=True)
class ImputationMethod:
    """A named imputation strategy. ``estimate`` takes typed rows and a column name, and adds an ``estimate`` column."""

    name: str
    estimate: Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class ImputationRule:
    """The imputation method to apply to one column of a sheet."""

    sheet: Sheet
    column: str
    method: ImputationMethod


def constant(fill_value: str) -> ImputationMethod:
    """Impute with a constant string."""
    return ImputationMethod(
        "constant", lambda rows, column: rows.withColumn("estimate", lit(fill_value))
    )


def forest(estimate_fn: Callable[[DataFrame], DataFrame]) -> ImputationMethod:
    """Impute with one of the random forest models in ``methods``."""
    return ImputationMethod("forest", lambda rows, column: estimate_fn(rows))


def text_model(text_col: str) -> ImputationMethod:
    """Impute with the label that a text classifier predicts from ``text_col``."""

    def fit_predict(rows: DataFrame, column: str) -> DataFrame:
        classifier = TextClassifier.fit(
            rows.filter(~is_blank(column) & ~is_blank(text_col)), text_col, column
        )
        return classifier.fill_gaps(rows, text_col, column, "estimate")

    return ImputationMethod("text_model", fit_predict)


def _estimate_by_mode(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(
        "estimate", lit(methods.get_most_frequent_text(rows, column))
    )


def _estimate_by_knn(rows: DataFrame, column: str) -> DataFrame:
    estimates = methods.estimate_starting_prices(methods.deduplicate_listings(rows))
    return lookup(rows, estimates.select("row_no", "estimate"), "row_no")


MODE = ImputationMethod("mode", _estimate_by_mode)
KNN = ImputationMethod("neighbours", _estimate_by_knn)
LEAVE_EMPTY = ImputationMethod(
    "none", lambda rows, column: rows.withColumn("estimate", lit(None))
)

DEFAULT_POLICY = (
    ImputationRule(SERVICE, "price", forest(methods.estimate_list_prices)),
    ImputationRule(SERVICE, "title", text_model("description")),
    ImputationRule(COMPETITOR, "starting_price", KNN),
    ImputationRule(EVENT, "budget", forest(methods.estimate_budgets)),
    ImputationRule(BENEFICIARY, "email", constant(UNKNOWN)),
    ImputationRule(BENEFICIARY, "phone", constant(UNKNOWN)),
    ImputationRule(BENEFICIARY, "last_name", constant(UNKNOWN)),
    ImputationRule(PROVIDER, "email", constant(UNKNOWN)),
    ImputationRule(REVIEW, "title", MODE),
    ImputationRule(REVIEW, "description", constant(UNKNOWN)),
    ImputationRule(EVALUATION, "comment", LEAVE_EMPTY),
    ImputationRule(COMPLAINT, "description", LEAVE_EMPTY),
)


def impute_sheet(raw_df: DataFrame, rules: Iterable[ImputationRule]) -> DataFrame:
    """Apply a sheet's imputation rules to its raw rows, in order."""
    for rule in rules:
        estimates = rule.method.estimate(
            methods.with_raw_cells(raw_df, rule.sheet), rule.column
        )
        raw_df = methods.fill_missing_cells(estimates, rule.sheet, rule.column)
    return raw_df


def impute_and_store_sheets(
    sheets: Sheets,
    store: Store,
    policy: Sequence[ImputationRule] = DEFAULT_POLICY,
    label: str = "",
) -> Sheets:
    """Impute each sheet in the policy, write it to ``<sheet>_completed``, and return sheets that use those tables.

    If ``label`` is set, tables last written with that label are reused instead of recomputed.
    """

    def read_or_impute(sheet: Sheet) -> DataFrame:
        table = store.table(f"{sheet.name}_completed")
        if label and table.is_at(label):
            return table.read()
        return table.replace(
            impute_sheet(
                sheets.raw(sheet), (rule for rule in policy if rule.sheet is sheet)
            ),
            label,
        )

    policy_sheets = list(dict.fromkeys(rule.sheet for rule in policy))
    imputed_by_sheet = dict(
        zip(policy_sheets, run_concurrently(store.spark, read_or_impute, policy_sheets))
    )
    version_sum = sum(
        store.table(f"{sheet.name}_completed").version() for sheet in policy_sheets
    )
    return sheets.replacing(imputed_by_sheet, f"completed{version_sum}")


def _hash_policy_cells(
    rows: DataFrame, rules: Mapping[int, ImputationRule], is_output: bool
) -> DataFrame:
    """Unpivot the columns covered by the rules. ``content`` hashes the row number and value, or is null if missing."""

    def hash_cell(rule: ImputationRule) -> Column:
        return when(
            ~methods.is_missing(rule.sheet, rule.column),
            fingerprint(["row_no", rule.column]),
        )

    cells = inline_records(
        {"rule": rule_id, "content": hash_cell(rule)} for rule_id, rule in rules.items()
    )
    return rows.select(cells, lit(is_output).alias("written"))


def _audit_imputation(
    cell_hashes: DataFrame, policy: Sequence[ImputationRule]
) -> DataFrame:
    """Count total, missing and altered cells per rule. A cell is altered if its hash occurs less often after the run."""
    is_missing = isnull("content")
    before = col("before")
    after = col("after")
    counts = (
        cell_hashes.groupBy("rule", "content")
        .agg(
            count_if(~col("written")).alias("before"),
            count_if("written").alias("after"),
        )
        .groupBy("rule")
        .agg(
            F.sum(after).alias("total_rows"),
            F.sum(when(is_missing, before)).alias("missing_before"),
            F.sum(when(is_missing, after)).alias("missing_after"),
            F.sum(when(~is_missing & (before > after), before - after)).alias(
                "altered_cells"
            ),
        )
    )
    rules = inline_constants(
        "rule int, table_name string, column_name string, method string",
        (
            (rule_id, rule.sheet.name, rule.column, rule.method.name)
            for rule_id, rule in enumerate(policy)
        ),
    )
    return (
        constant_rows(cell_hashes.sparkSession, rules)
        .join(counts, "rule", "left")
        .drop("rule")
        .fillna(0)
    )


def imputation_policy_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: Sequence[ImputationRule] = DEFAULT_POLICY,
) -> DataFrame:
    """Impute and store every sheet in the policy, then audit the stored tables against the input."""
    source_sheets = Sheets.exported(spark, source_dir)
    imputed_sheets = impute_and_store_sheets(
        source_sheets, Store(spark, output_dir), policy
    )

    def hash_sheet_cells(sheet: Sheet) -> DataFrame:
        rules = {
            rule_id: rule for rule_id, rule in enumerate(policy) if rule.sheet is sheet
        }
        return _hash_policy_cells(source_sheets.raw(sheet), rules, False).unionByName(
            _hash_policy_cells(imputed_sheets.raw(sheet), rules, True)
        )

    return _audit_imputation(
        union_all(map(hash_sheet_cells, dict.fromkeys(rule.sheet for rule in policy))),
        policy,
    )
