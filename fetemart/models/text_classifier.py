"""Text classification with TF-IDF features and multinomial logistic regression."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
)

from fetemart.functions.text import blank_to_null, is_blank
from fetemart.operators.lookup import lookup
from fetemart.operators.numbering import rank_rows
from fetemart.sources.scratch import cached, materialize

# Number of feature hashing buckets. No words are dropped, and only buckets in use get weights.
HASH_WIDTH = 1 << 20

# Training stops when the relative loss improvement falls below this value; there is no iteration limit.
TOLERANCE = 1e-3
MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 250_000

# Variance of the prior on the weights. Features are not standardised, as that would favour rare words.
PRIOR_VARIANCE = 3.0

_WORD = r"[\p{L}\p{N}]+"
_NO_LIMIT = 2**31 - 1


def _hashed_words(text: str) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    return transform(words, lambda word: pmod(F.hash(word), HASH_WIDTH).cast("string"))


def _training_tasks(row_count: int, num_cores: int) -> int:
    """Return the number of training tasks.

    Each task shuffles a full gradient per iteration, so a core gets multiple tasks only when needed
    to stay within ``MAX_ROWS_PER_TASK``.
    """
    tasks_per_core = math.ceil(row_count / (num_cores * MAX_ROWS_PER_TASK))
    return min(math.ceil(row_count / MIN_ROWS_PER_TASK), num_cores * tasks_per_core)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. ``classes`` indexes the training labels from 0 by descending frequency."""

    classes: DataFrame
    model: PipelineModel | None = None
    top_share: float | None = None

    @classmethod
    def fit(cls, labelled_df: DataFrame, text: str, label: str) -> "TextClassifier":
        """Train the classifier. Every input row must have a label."""
        labelled_df = labelled_df.select(col(label).alias("predicted"), text)
        has_words = F.max(col(text).rlike(_WORD)).alias("has_words")
        label_counts_df = labelled_df.groupBy("predicted").agg(
            count("*").alias("n"), has_words
        )
        ranked_df = materialize(
            rank_rows(label_counts_df, [desc("n"), "predicted"], "_class", start=0)
        )
        num_classes, row_count, majority_count, has_any_words = ranked_df.agg(
            count("*"), F.sum("n"), F.max("n"), F.max("has_words")
        ).first()
        classes_df = ranked_df.select("_class", "predicted")
        if num_classes < 2 or not has_any_words:
            return cls(
                classes_df,
                top_share=majority_count / row_count if num_classes else None,
            )

        # Training costs far more per byte than a scan, so the input partitioning is too coarse.
        num_tasks = _training_tasks(
            row_count, labelled_df.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned_df = lookup(
            labelled_df, classes_df, "predicted", spread_by=text
        ).repartition(num_tasks)
        regression = LogisticRegression(
            labelCol="_class",
            family="multinomial",
            regParam=1 / (PRIOR_VARIANCE * row_count),
            standardization=False,
            tol=TOLERANCE,
            maxIter=_NO_LIMIT,
        )
        stages = [
            CountVectorizer(
                inputCol="_words", outputCol="_counts", vocabSize=HASH_WIDTH
            ),
            IDF(inputCol="_counts", outputCol="_weights"),
            Normalizer(inputCol="_weights", outputCol="features"),
            regression,
        ]
        with cached(
            repartitioned_df.select("_class", _hashed_words(text).alias("_words"))
        ) as training_df:
            return cls(classes_df, Pipeline(stages=stages).fit(training_df))

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``.

        Falls back to the most frequent label if the training data had only one class or no words.
        Both columns are null if there was no training data.
        """
        if self.model is None:
            scored_df = df
            predicted_class = lit(0)
            confidence = lit(self.top_share)
        else:
            scored_df = self.model.transform(
                df.withColumn("_words", _hashed_words(text))
            )
            predicted_class = col("prediction")
            confidence = array_max(vector_to_array(col("probability")))
        classified_df = scored_df.select(
            *df.columns,
            predicted_class.cast("bigint").alias("_class"),
            confidence.cast("double").alias("confidence"),
        )
        return lookup(classified_df, self.classes, "_class", text).select(
            *df.columns, "predicted", "confidence"
        )

    def fill_gaps(
        self, df: DataFrame, text: str, label: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the existing label, or the predicted label where it is blank."""
        # Null out the text of labelled rows so that scoring them costs almost nothing.
        masked_df = df.withColumn("_asked", when(is_blank(label), col(text)))
        imputed_label = coalesce(blank_to_null(label), "predicted")
        return self.predict(masked_df, "_asked").select(
            *df.columns, imputed_label.alias(output_col)
        )
