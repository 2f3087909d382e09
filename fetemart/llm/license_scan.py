"""Detect licence notices in Spark SQL with a paragraph classifier, then confirm them against templates.

The classifier is a sparse multinomial logistic regression on unigrams and bigrams. It has few enough
weights to embed them in the query plan as literals, so the corpus is scored without a join.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fetemart.llm.license_templates import (
    OTHER_LICENSE_NAMES,
    NEGATIVE_PASSAGES,
    notices,
    templates,
)
from fetemart.llm.tables import sample_by_hash, stored
from fetemart.operators.frames import (
    with_pushdown_barrier,
    constant_rows,
    inline_constants,
)

UNKNOWN = "unknown"

# Split on a newline only after the end of a sentence or before a blank line, so wrapped lines stay together.
PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"

# Approximate number of augmented examples generated per licence family.
VARIANTS_PER_FAMILY = 200

# Grid of (temperature, unknown-class logit shift) values searched during calibration.
CALIBRATION_GRID = tuple(
    product((0.5, 0.7, 1.0, 1.4, 2.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0))
)


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _word_bigrams(words: Column) -> Column:
    return array_compact(
        transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", posexplode(split("text", PARAGRAPH_END)).alias("paragraph", "text")
    )


def _template_containment(bigrams: Column, template_bigrams: Column) -> Column:
    """Return the highest fraction of any one template's bigrams that is contained in ``bigrams``."""
    return array_max(
        transform(
            template_bigrams, lambda x: size(array_intersect(bigrams, x)) / size(x)
        )
    )


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier. Class 0 is unknown; ``weights`` maps each selected term to its per-class coefficients."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: dict[str, Sequence[float]]
    template_pairs: dict[str, list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add uncalibrated ``logits`` computed from the ``words`` column."""
        terms_sql = ", ".join(f"'{term}'" for term in self.weights)
        prefixes_sql = ", ".join(
            sorted({f"'{term.split()[0]}'" for term in self.weights if " " in term})
        )
        bigrams_sql = f"transform(words, (word, at) -> IF(word IN ({prefixes_sql}), concat(word, ' ', get(words, at + 1)), NULL))"
        matched_terms = expr(
            f"array_distinct(filter(concat(words, {bigrams_sql}), term -> term IN ({terms_sql})))"
        )
        weights = _json_literal(self.weights, "map<string, array<double>>")
        intercepts = _json_literal(self.intercepts, "array<double>")
        logits = aggregate(
            matched_terms,
            intercepts,
            lambda acc, term: zip_with(acc, weights[term], lambda a, b: a + b),
        )
        return df.withColumn("logits", logits)


def _with_class_odds(
    df: DataFrame, temperature: Column | float, unknown_shift: Column | float
) -> DataFrame:
    """Add the calibrated softmax numerators as ``odds`` and their sum as ``total``."""
    odds = transform(
        "logits",
        lambda logit, i: exp(
            logit / temperature + (i == 0).cast("int") * unknown_shift
        ),
    )
    return df.withColumn("odds", odds).withColumn(
        "total", aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    )


def _augment_templates(
    spark: SparkSession,
    labeled_texts: Sequence[tuple[str, str]],
    classes: Sequence[str],
) -> DataFrame:
    """Generate labelled variants that mimic real notices by prepending a copyright line or dropping words."""
    family_sizes = Counter(family for family, _ in labeled_texts)
    rows = [
        (classes.index(name), text, max(8, VARIANTS_PER_FAMILY // family_sizes[name]))
        for name, text in labeled_texts
    ]
    copies = constant_rows(
        spark, inline_constants("label int, text string, copies int", rows)
    ).selectExpr(
        "label",
        "text",
        "explode(transform(sequence(1, copies), copy -> xxhash64(text, copy))) AS draw",
    )
    prefix = expr(
        "IF(pmod(draw, 7) = 0 AND label > 0, 'Copyright (c) the authors. All rights reserved. ', '')"
    )
    tokenized = copies.withColumn("words", _words(concat(prefix, "text")))
    word_dropout = "filter(words, (word, at) -> size(words) < 16 OR pmod(xxhash64(draw, at), 16) > 0) AS words"
    return tokenized.selectExpr("label", "draw", word_dropout)


def _sample_negative_paragraphs(
    documents: DataFrame, max_paragraphs: int, template_bigrams: list[list[str]]
) -> DataFrame:
    """Sample corpus paragraphs by hash as negative examples, excluding any that resemble a template."""
    paragraphs = _split_paragraphs(documents).select(
        xxhash64("doc_id", "paragraph", "text").alias("draw"), "text"
    )
    sampled = sample_by_hash(paragraphs, ["draw"], max_paragraphs, documents.count())
    tokenized = stored(sampled).select("draw", _words("text").alias("words"))
    vocabulary = _json_literal(
        sorted({bigram for bigrams in template_bigrams for bigram in bigrams}),
        "array<string>",
    )
    with_bigrams = with_pushdown_barrier(
        tokenized.withColumn(
            "pairs", array_intersect(_word_bigrams(col("words")), vocabulary)
        )
    )
    containment = _template_containment(
        col("pairs"), _json_literal(template_bigrams, "array<array<string>>")
    )
    return with_bigrams.filter((size("pairs") == 0) | (containment < 0.5)).select(
        lit(0).alias("label"), "draw", "words"
    )


def _calibrate(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Return the model with the temperature and unknown-class shift that minimize holdout log loss."""
    grid = inline_constants("temperature double, shift double", CALIBRATION_GRID)
    trials = model.with_logits(holdout).select("label", "logits", grid)
    grouped = _with_class_odds(trials, col("temperature"), col("shift")).groupBy(
        "temperature", "shift"
    )
    losses = grouped.agg(
        expr("round(avg(-ln(odds[label] / total)), 6) AS loss")
    ).orderBy("loss", "temperature", "shift")
    temperature, shift, _ = losses.first()
    return replace(model, temperature=temperature, unknown_shift=shift)


def train_license_model(
    documents: DataFrame, max_paragraphs: int = 2000, reg_param: float = 2e-4
) -> LicenseModel:
    """Train the classifier on augmented templates and calibrate it on a 20% holdout set.

    The unknown class is trained on licences of other families, ordinary uses of licence words, and
    at most ``max_paragraphs`` paragraphs sampled from ``documents``, which may be empty.
    """
    spark = documents.sparkSession
    labeled_texts = templates()
    classes = [UNKNOWN, *dict.fromkeys(family for family, _ in labeled_texts)]
    tokenized = constant_rows(
        spark, inline_constants("family string, text string", labeled_texts)
    ).withColumn("words", _words("text"))
    bigram_rows = tokenized.select(
        "family", array_distinct(_word_bigrams(col("words")))
    ).collect()
    template_bigrams = {
        name: [bigrams for family, bigrams in bigram_rows if family == name]
        for name in classes[1:]
    }

    # Empty strings represent the many paragraphs that contain no licence words.
    negative_texts = [
        (UNKNOWN, text)
        for text in (*notices(OTHER_LICENSE_NAMES), *NEGATIVE_PASSAGES, *[""] * 25)
    ]
    terms = concat("words", _word_bigrams(col("words")))
    variants = _augment_templates(spark, labeled_texts + negative_texts, classes)
    vocabulary = sorted(
        row[0] for row in variants.select(explode(terms)).distinct().collect()
    )
    corpus_negatives = _sample_negative_paragraphs(
        documents, max_paragraphs, [bigrams for _, bigrams in bigram_rows]
    )
    examples = stored(
        variants.union(corpus_negatives).withColumn("terms", terms).coalesce(1)
    )
    is_holdout = pmod("draw", 5) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.5,
        standardization=False,
    )
    lr_model = (
        estimator.setTol(1e-4)
        .setMaxIter(2**31 - 1)
        .fit(vectorizer.transform(examples.filter(~is_holdout)))
    )
    term_weights = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    )
    # Map literal lookups are linear scans, so put the short, more frequent terms first.
    weights = {
        term: row
        for term, row in sorted(term_weights, key=lambda item: len(item[0]))
        if any(row)
    }
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, template_bigrams
    )
    return _calibrate(model, examples.filter(is_holdout))


def license_paragraphs(
    documents: DataFrame, model: LicenseModel, min_resemblance: float = 0.7
) -> DataFrame:
    """Return every paragraph whose predicted class is a licence family.

    The columns are ``doc_id``, ``paragraph`` (zero-based), ``text``, ``family``, ``probability``,
    ``resemblance`` (the highest bigram containment across the family's templates) and ``confirmed``
    (whether it reaches ``min_resemblance``). Each paragraph gets one family; ties go to the unknown
    class, then to the family listed first.
    """
    tokenized = _split_paragraphs(documents).withColumn("words", _words("text"))
    scored = _with_class_odds(
        model.with_logits(tokenized), model.temperature, model.unknown_shift
    )
    prediction_exprs = (
        "int(array_position(odds, array_max(odds))) - 1 AS label",
        "array_max(odds) / total AS probability",
    )
    candidates = with_pushdown_barrier(
        scored.selectExpr("doc_id", "paragraph", "text", *prediction_exprs)
    ).filter("label > 0")
    family = get(_json_literal(model.classes, "array<string>"), "label")
    with_bigrams = candidates.withColumn("words", _words("text")).withColumn(
        "pairs", _word_bigrams(col("words"))
    )
    template_bigrams = _json_literal(
        model.template_pairs, "map<string, array<array<string>>>"
    )[family]
    with_resemblance = with_pushdown_barrier(with_bigrams).select(
        *("doc_id", "paragraph", "text", family.alias("family"), "probability"),
        _template_containment(col("pairs"), template_bigrams).alias("resemblance"),
    )
    return with_resemblance.withColumn(
        "confirmed", col("resemblance") >= min_resemblance
    )


def document_licenses(
    documents: DataFrame, model: LicenseModel, min_resemblance: float = 0.7
) -> DataFrame:
    """Return the confirmed ``families``, the most probable as ``license``, and all ``notices`` per ``doc_id``.

    ``notices`` holds the document's ``license_paragraphs`` in order, without their text. A document with
    no confirmed notice, such as a null or empty text, gets the licence ``unknown``. Rows with the same
    id, including null, count as one document. Other columns are ignored; empty input gives empty output.
    """
    notice = struct(
        "paragraph", "family", "probability", "resemblance", "confirmed"
    ).alias("notice")
    detected = license_paragraphs(documents, model, min_resemblance).select(
        "doc_id", notice
    )
    with_all_ids = detected.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    aggregated = with_all_ids.groupBy("doc_id").agg(
        sort_array(collect_set("notice")).alias("notices")
    )
    confirmed = F.filter("notices", lambda x: x["confirmed"])
    by_probability = transform(
        confirmed, lambda x: struct(x["probability"], x["family"].alias("family"))
    )
    return aggregated.select(
        "doc_id",
        coalesce(array_max(by_probability)["family"], lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )
