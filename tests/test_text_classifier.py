from pyspark.ml import Pipeline

from fetemart.models.text_classifier import MIN_ROWS_PER_TASK, TextClassifier


def test_training_uses_one_partition_per_core_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    examples = session.range(3 * cores * MIN_ROWS_PER_TASK).selectExpr(
        "string(id) AS text", "string(id % 2) AS label"
    )
    partition_counts = []
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda _, train_df: partition_counts.append(train_df.rdd.getNumPartitions()),
    )
    TextClassifier.fit(examples, "text", "label")
    assert partition_counts == [cores]
