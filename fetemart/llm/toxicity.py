"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions let an insult combined with a mention of a group score higher than the two
terms do separately, which a linear model cannot express.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    when,
)

from fetemart.llm.arrays import (
    bounds_from_lengths,
    from_binary_array,
    unique_within_rows,
    row_sums,
    sort_within_rows,
    to_binary_array,
)
from fetemart.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
)
from fetemart.llm.tables import sample_by_hash, select_id_and_text, map_texts, stored
from fetemart.llm.words import hash_strings, plain_words

# Word prefixes of these lengths are also terms, so inflections and compounds share features.
STEM_LENGTHS = (3, 5, 7)

# Terms are hashed to this many bits, which bounds the model size regardless of vocabulary.
HASH_BITS = 24

# Critical value of the likelihood-ratio test for term-label association at the 1% significance level.
CHI_SQUARE_THRESHOLD = 6.63


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes as a ragged array: words, stems and an extra term for each that repeats."""
    words = plain_words(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    word_hashes = [hash_strings(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        word_hashes.append(
            (hash_strings(stems.dictionary) + np.uint64(length))[
                stems.indices.to_numpy()
            ]
        )
    bounds = words.bounds * len(word_hashes)
    # The lowest bit distinguishes a repeat from a first occurrence.
    hashes = (np.stack(word_hashes, axis=1) << 1).astype(np.int32) & (2**HASH_BITS - 1)
    terms, is_first = sort_within_rows(hashes.take(words.codes, axis=0).ravel(), bounds)
    return unique_within_rows(terms + ~is_first, bounds)


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, bounds = hashed_terms(texts)
    return pa.ListArray.from_arrays(bounds, terms)


def _extract_features(
    vocabulary: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    terms, bounds = hashed_terms(texts)
    indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return indices[indices >= 0], bounds_from_lengths(row_sums(indices >= 0, bounds))


def _serialize_features(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    return to_binary_array(*_extract_features(vocabulary, texts))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier in which feature ``i`` is the term with hash ``vocabulary[i]``."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(*_extract_features(self.vocabulary, texts))
        )


def _log_likelihood(toxic_count: Column, row_count: Column) -> Column:
    return sum(
        when(count > 0, count * log(count / row_count)).otherwise(0.0)
        for count in (toxic_count, row_count - toxic_count)
    )


def _select_significant_terms(examples: DataFrame) -> np.ndarray:
    """Return all terms significantly associated with either label."""
    total_rows, total_toxic = map(
        lit, examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    )
    terms = examples.select(
        "toxic", explode_outer(map_texts(_term_lists, "array<int>")).alias("term")
    )
    row_count = F.count("*")
    toxic_count = F.sum("toxic")
    split_log_likelihood = _log_likelihood(toxic_count, row_count) + _log_likelihood(
        total_toxic - toxic_count, total_rows - row_count
    )
    term_stats = (
        terms.dropna()
        .groupBy("term")
        .agg(
            (
                2 * (split_log_likelihood - _log_likelihood(total_toxic, total_rows))
            ).alias("ratio")
        )
    )
    return np.sort(
        term_stats.filter(col("ratio") >= CHI_SQUARE_THRESHOLD)
        .toArrow()["term"]
        .to_numpy()
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rank: int = 8,
    steps: int = 1000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Runs ``steps`` gradient steps on at most ``max_examples`` documents, sampled by a hash of the ID.
    Each term significantly associated with a label in the sample gets a weight and ``rank`` factors;
    these are zero for all other terms. The result does not depend on the partitioning.

    Null IDs and other labels are ignored, and conflicting labels resolve to toxic. Duplicate texts count
    once, and an ID with several texts uses the one that sorts first. Without examples, all scores are 0.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = select_id_and_text(documents)
    matched_labels = stored(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_by_hash(
        matched_labels, ["doc_id"], max_examples, matched_labels.count()
    )
    deduplicated_docs = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    examples = stored(deduplicated_docs.select("text", "toxic").distinct())

    vocabulary = _select_significant_terms(examples)
    encoded = examples.select(
        map_texts(partial(_serialize_features, vocabulary), "binary").alias("features"),
        "toxic",
    )
    table = encoded.toArrow().sort_by(
        [("features", "ascending"), ("toxic", "ascending")]
    )
    features, bounds = from_binary_array(table["features"], np.int32)
    machine = fit_factorization_machine(
        features,
        bounds,
        table["toxic"].to_numpy(),
        len(vocabulary),
        rank,
        steps,
        penalty,
    )
    return ToxicityModel(vocabulary, machine)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a row's full ``text`` is toxic.

    No other column is read, so identical texts get identical scores. A text that is null, empty or
    has no in-vocabulary terms gets the model's base score.
    """
    return map_texts(model.scores, "double")
