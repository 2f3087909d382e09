"""Jobs that run each operator with its production settings on a directory of corpus tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    transform,
)

from fetemart.llm.decontamination import Benchmark
from fetemart.llm.embedding_dedup import find_near_duplicate_vectors
from fetemart.llm.jaccard_join import near_duplicate_groups
from fetemart.llm.language_id import identify_languages, train_language_filters
from fetemart.llm.license_scan import document_licenses, train_license_model
from fetemart.llm.lm_scoring import cross_entropy_difference
from fetemart.llm.packing import pack_pieces
from fetemart.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from fetemart.llm.sharding import hilbert_shards
from fetemart.llm.tables import join_narrow, stored
from fetemart.llm.tokens import tokenize_and_split, tokenizer_file
from fetemart.llm.toxicity import toxicity_score, train_toxicity_model

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.3
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of 0.98 or more, and mark one per group as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.98
    )


def sequence_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences. Each piece's token ids are replaced by a checksum."""
    documents = read_table(spark, corpus_dir, "documents")
    pieces = tokenize_and_split(
        documents,
        tokenizer_file(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    documents = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    filters = train_language_filters(documents.filter("NOT held_out"))
    return identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def text_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), similarity=0.75, width=5
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of four folds from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the license families declared in each document's paragraphs."""
    documents = read_table(spark, corpus_dir, "documents")
    return document_licenses(documents, train_license_model(documents))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List every (document, benchmark item) pair where the document contains at least half of the item."""
    return Benchmark(read_table(spark, corpus_dir, "benchmark")).find_in(
        read_table(spark, corpus_dir, "documents")
    )


def quality_likeness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus. Lower is better."""
    high_quality = (
        read_table(spark, corpus_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    documents = join_narrow(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        high_quality,
        "doc_id",
        "left",
    )
    return cross_entropy_difference(documents, col("quality") == 1)


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Partition the documents into 40 shards with equal row counts, clustered by language, source and length.

    Each text is replaced by its size and checksum. Null text is treated as empty.
    """
    size = (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    documents = read_table(spark, corpus_dir, "documents").fillna({"text": ""})
    metadata = stored(
        documents.select(
            "doc_id", size, crc32("text").alias("text_crc32"), *SHARD_DIMENSIONS
        )
    )
    return hilbert_shards(
        metadata, SHARD_DIMENSIONS, SHARDS, ties=("text_crc32", "doc_id")
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'rows' AS law",
            "shard",
            "slot",
            "CAST(NULL AS int) AS grown_shard",
        ),
        *("curve_index", *SHARD_DIMENSIONS),
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and list the credentials in every document, with a digest of the base rule matches.

    Base rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, corpus_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


JOBS = (
    embedding_near_duplicates,
    sequence_packing,
    document_languages,
    text_near_duplicates,
    document_toxicity,
    license_report,
    benchmark_leaks,
    quality_likeness,
    document_shards,
    secret_report,
)
