import random

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from fetemart.llm.jobs import document_languages, read_table
from fetemart.llm.language_id import identify_languages, train_language_filters
from tests.llm.support import documents, sample_folder, with_clashing_columns

# Twelve synthetic languages (too many for a one-byte bitmask), each using a different range of Chinese characters.
ALPHABETS = {
    f"l{lang_index}": [chr(0x4E00 + 5 * lang_index + offset) for offset in range(8)]
    for lang_index in range(12)
}


def generate_text(rng: random.Random, alphabet, num_words: int) -> str:
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(num_words))


def make_training_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def predict_languages(spark, filters, texts):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), filters
    ).orderBy("doc_id")
    return predictions_df.select("lang_pred", "score").collect()


def test_identifies_language_of_held_out_documents(spark):
    predictions_df = document_languages(spark, sample_folder())
    assert predictions_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = predictions_df.join(
        read_table(spark, sample_folder(), "documents"), "doc_id"
    ).toPandas()
    assert 0.15 < rows.held_out.mean() < 0.25 and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_held_out_labels_and_metadata_do_not_affect_predictions(spark, tmp_path):
    folder = sample_folder("sf0.001")
    corrupted_lang = when(crc32(col("doc_id").cast("string")) % 5 == 0, "xx").otherwise(
        col("lang")
    )
    modified_df = read_table(spark, folder, "documents").withColumns(
        {"lang": corrupted_lang, "source": lit("elsewhere")}
    )
    modified_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(document_languages(spark, path).collect())
        for path in (folder, str(tmp_path))
    )
    assert after == before


def test_handles_many_languages_edge_case_texts_and_ties(large_table_spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, alphabet, 900 if lang == "l3" else 600))
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [rows[3], (None, "unlabelled"), ("silent", None), ("silent", "123")]
    filters = train_language_filters(make_training_df(large_table_spark, rows))
    assert sorted(filters.languages) == sorted(ALPHABETS)

    mixed_language_text = f"{generate_text(rng, ALPHABETS['l0'], 20_000)} {generate_text(rng, ALPHABETS['l9'], 30_000)}"
    texts = [
        *(generate_text(rng, alphabet, 20) for alphabet in ALPHABETS.values()),
        mixed_language_text,
    ]
    assert [
        row.lang_pred for row in predict_languages(large_table_spark, filters, texts)
    ] == [*ALPHABETS, "l9"]
    edge_case_predictions = predict_languages(
        large_table_spark, filters, [None, "", " \n", "12 ?!", "🎉", "́", "q", "q"]
    )
    assert edge_case_predictions == [("und", 0)] * 6 + [("l3", 0)] * 2


def test_saturated_filter_false_positives_do_not_cause_misclassification(spark):
    rng = random.Random(1)
    high_resource_alphabet = "abcdefghijklmnopqrst"
    low_resource_alphabet = "uvwxyzäöüéèê"
    rows = [
        ("rich", generate_text(rng, high_resource_alphabet, 2500)),
        ("poor", generate_text(rng, low_resource_alphabet, 12)),
    ]
    filters = train_language_filters(make_training_df(spark, rows), slot_bits=15)
    assert (
        filters.false_positive_rates[0] > 0.4 > 0.001 > filters.false_positive_rates[1]
    )
    (prediction,) = predict_languages(
        spark, filters, [generate_text(rng, low_resource_alphabet, 500)]
    )
    assert (
        prediction.lang_pred == "poor"
        and prediction.score < filters.false_positive_rates[0]
    )


@pytest.mark.parametrize("texts", [[], ["words"]])
def test_empty_training_set_predicts_undetermined(spark, texts):
    assert predict_languages(
        spark, train_language_filters(make_training_df(spark, [])), texts
    ) == [("und", 0)] * len(texts)
