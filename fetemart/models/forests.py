"""Random forest regression on DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from fetemart.functions.arithmetic import clamp, ratio
from fetemart.operators.lookup import lookup
from fetemart.sources.scratch import cached, materialize, new_scratch_path

SEED = 42
SPLIT_CANDIDATES = 128
ROWS_PER_TASK = 100_000

# Spark's maximum tree depth, used when no limit is given.
DEEPEST_TREE = 30

# Splits with a lower gain would only fit floating-point noise in a constant target.
_MIN_GAIN = 1e-15

# Rows with identical features are pre-aggregated into this many random shards for bootstrap sampling.
SHARDS = 16


@dataclass(frozen=True)
class Forest:
    """A random forest regressor whose predictions are clamped to the range of its training targets."""

    features: Sequence[str]
    model: RandomForestRegressionModel | None
    lowest: float | None
    highest: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        num_trees: int = 100,
        max_depth: int | None = None,
        weight: str | None = None,
    ) -> "Forest":
        """Train on input that has no nulls. The result is deterministic regardless of input partitioning."""
        training_df = df.select(
            *(col(name).cast("double") for name in features),
            col(target).cast("double").alias("label"),
            (col(weight) if weight else lit(1)).cast("double").alias("_weight"),
        )
        row_count, min_label, max_label = training_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if not row_count:
            return cls(features, None, None, None)
        regressor = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth or DEEPEST_TREE,
            maxBins=SPLIT_CANDIDATES,
            featureSubsetStrategy="all",
            minInfoGain=_MIN_GAIN,
            weightCol="_weight",
            seed=SEED,
        )
        repartitioned_df = training_df.repartition(
            math.ceil(row_count / ROWS_PER_TASK), *training_df.columns
        )
        with cached(
            _assemble_features(
                repartitioned_df.sortWithinPartitions(*training_df.columns), features
            )
        ) as assembled_df:
            return cls(features, regressor.fit(assembled_df), min_label, max_label)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, or null if there was no training data."""
        if self.model is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        # On small inputs a tree's bootstrap sample may be empty. Such trees predict 0, so exclude them from the mean.
        num_fitted_trees = sum(
            tree._java_obj.rootNode().impurityStats().rawCount() > 0
            for tree in self.model.trees
        )
        prediction = clamp(
            col("prediction") * (self.model.getNumTrees / max(num_fitted_trees, 1)),
            self.lowest,
            self.highest,
        )
        return self.model.transform(_assemble_features(df, self.features)).select(
            *df.columns, prediction.alias(output_col)
        )

    def importances(self, spark: SparkSession) -> dict[str, float]:
        """Return each feature's share of the squared-error reduction across all trees, or 0 if there are no splits."""
        gain_by_feature = {}
        if self.model:
            # Only a saved model exposes node data publicly. The first impurity statistic is the node's weight.
            model_path = new_scratch_path(spark)
            self.model.save(model_path)
            splits_df = (
                spark.read.parquet(f"{model_path}/data")
                .select("nodeData.*")
                .filter("leftChild >= 0")
            )
            gains_df = splits_df.groupBy("split.featureIndex").agg(
                F.sum(col("gain") * col("impurityStats")[0])
            )
            gain_by_feature = dict(gains_df.collect())
        total_gain = sum(gain_by_feature.values()) or 1.0
        return {
            name: gain_by_feature.get(index, 0.0) / total_gain
            for index, name in enumerate(self.features)
        }


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_predict_forest(
    df: DataFrame, target: str, categories: Sequence[str], numbers: Sequence[str] = ()
) -> DataFrame:
    """Train a random forest on the rows with a non-null ``target`` and add its prediction as ``estimate``.

    Squared-error splits need only the count and mean of rows with identical features, so the forest
    trains on weighted aggregates and predicts once per distinct feature combination. Categorical values,
    including null, are mean target encoded, which gives the optimal split order for a regression tree
    and works at any cardinality. Null numeric features are filled with 0.
    """
    category_hashes = {f"_code_{name}": xxhash64(name) for name in categories}
    numeric_features = {f"_feature_{name}": coalesce(name, lit(0)) for name in numbers}
    encoded_df = df.withColumns({**category_hashes, **numeric_features}).withColumn(
        "_combination", xxhash64(*category_hashes, *numeric_features)
    )
    aggregated_df = materialize(
        encoded_df.groupBy(
            "_combination",
            *category_hashes,
            *numeric_features,
            pmod(F.hash("row_no"), SHARDS).alias("_shard"),
        ).agg(count(target).alias("_rows"), F.sum(target).alias("_sum"))
    )

    target_mean = ratio(F.sum("_sum"), F.sum("_rows"))
    global_mean = aggregated_df.agg(target_mean).first()[0]
    for hash_col in category_hashes:
        means_df = aggregated_df.groupBy(hash_col).agg(
            coalesce(target_mean, lit(global_mean)).alias(f"{hash_col}_mean")
        )
        aggregated_df = lookup(
            aggregated_df, means_df, hash_col, spread_by="_combination"
        )
    features = [
        *(f"{hash_col}_mean" for hash_col in category_hashes),
        *numeric_features,
    ]
    aggregated_df = materialize(
        aggregated_df.withColumn("_mean", ratio("_sum", "_rows"))
    )

    forest = Forest.fit(
        aggregated_df.filter(col("_rows") > 0), "_mean", features, weight="_rows"
    )
    estimates_df = forest.predict(
        aggregated_df.dropDuplicates(["_combination"]), "estimate"
    ).select("_combination", "estimate")
    return lookup(encoded_df, materialize(estimates_df), "_combination").select(
        *df.columns, "estimate"
    )
