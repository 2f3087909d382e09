"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory.

All stages except the last preserve their input columns, including any extra ones. Null or empty text
is never flagged as a duplicate, a benchmark leak or a secret, so unless the labels mark it as toxic it
is packed as a single end-of-document token. Rows that share an ID are deduplicated, rows with a null
ID are never treated as duplicates, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from fetemart.cli import main
from fetemart.llm.decontamination import Benchmark
from fetemart.llm.jaccard_join import drop_near_duplicates
from fetemart.llm.jobs import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
)
from fetemart.llm.packing import pack_pieces
from fetemart.llm.secret_scan import redact_secrets
from fetemart.llm.tables import stored
from fetemart.llm.tokens import tokenize_and_split, tokenizer_file
from fetemart.llm.toxicity import toxicity_score, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep documents that score below the threshold."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model) < TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, similarity=0.75, width=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack each chunk and its token ``ids`` into a training sequence."""
    chunks = tokenize_and_split(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(["pipeline", *sys.argv[1:]], {"pipeline": run})
