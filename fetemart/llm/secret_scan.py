"""Detect and redact credentials in Spark SQL.

Each rule is evaluated only on the candidate documents returned by a trigram index. A rule whose
pattern requires no trigram is evaluated on every document.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from fetemart.llm.tables import join_narrow, sanitize_utf8
from fetemart.llm.trigram_index import build_postings, find_candidates, id_bit, id_block
from fetemart.llm.trigram_query import MATCH_ALL, trigram_query, trigrams_in
from fetemart.operators.frames import with_pushdown_barrier

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Reports leftmost non-overlapping matches whose ``group`` reaches ``least_length``.

    The pattern is a Java regular expression that must not match the empty string. The capture group is the
    secret itself and must end where the match ends; use a lookahead for required trailing context. The span
    covers the group, or the entire match if ``whole_match`` is set, e.g. to include the name before a secret.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    Rule(
        "github", r"(?<!\w)(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    Rule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
    Rule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def _prefix_scan(
    combine: Callable[[Column, Column], Column], values: Column, count: Column
) -> Column:
    """Compute prefix sums or maxima of ``count`` non-negative values by stride doubling, as appends copy the array."""
    return aggregate(
        sequence(lit(0), log2(count).cast("int")),
        values,
        lambda acc, power: transform(
            acc,
            lambda value, i: combine(
                value, zeroifnull(get(acc, i - F.pow(2, power).cast("int")))
            ),
        ),
    )


def _match_spans(rule: Rule, rule_index: int, matches: Column) -> Column:
    """Convert a rule's matches to spans. End offsets are the cumulative lengths of the gaps and matches."""
    count = size(matches)
    gaps = F.slice(split("text", rule.pattern), 1, count)
    ends = _prefix_scan(
        add,
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
        count,
    )
    secrets = (
        regexp_extract_all("text", lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    captures = arrays_zip(matches.alias("match"), secrets.alias("secret"))

    def build_span(end: Column, capture: Column) -> Column:
        start = end - length(capture["match" if rule.whole_match else "secret"])
        meets_min_length = length(capture["secret"]) >= rule.least_length
        return when(
            meets_min_length, struct(start, lit(rule_index), end, lit(rule.kind))
        )

    return when(
        count > 0,
        F.filter(zip_with(ends, captures, build_span).cast(_SPANS_TYPE), isnotnull),
    ).otherwise(array())


def _scan_documents(
    documents: DataFrame, rules: Sequence[Rule], postings: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, with its sanitized ``text`` and detected ``secrets``."""
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = documents.select(struct("*"), id_block(), id_bit()).toDF("row", "block", "bit")
    if queries:
        if postings is None:
            postings = build_postings(
                documents, set().union(*map(trigrams_in, queries.values()))
            )
        df = join_narrow(
            df, find_candidates(postings, list(queries.values())), "block", "left"
        )

    def extract_matches(rule: Rule) -> Column:
        is_candidate = (
            f"candidates[{list(queries).index(rule)}] & bit != 0"
            if rule in queries
            else "true"
        )
        return when(
            expr(is_candidate), regexp_extract_all("text", lit(rule.pattern), 0)
        )

    match_cols = [f"matches_{i}" for i in range(len(rules))]
    sanitized = df.withColumn("text", sanitize_utf8("row.text"))
    matched = with_pushdown_barrier(
        sanitized.select("row", "text", *map(extract_matches, rules)).toDF(
            "row", "text", *match_cols
        )
    )
    spans = flatten(
        array(
            *(_match_spans(rule, i, col(match_cols[i])) for i, rule in enumerate(rules))
        )
    )
    fields = ("kind", "start", "end")
    secrets = transform(
        sort_array(spans),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )
    return with_pushdown_barrier(
        matched.select("row", "text", secrets.alias("secrets"))
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` sorted by start, then rule.

    Offsets are in code points, and the end is exclusive. Spans of different kinds may overlap. Pass
    precomputed ``postings`` for these documents to run new rules without reindexing; otherwise the
    trigrams that the rules need are indexed on the fly.

    A null or empty text has no secrets. Each row is evaluated on its own full text, even if its id is
    duplicated or null. Other columns are ignored, and empty input gives empty output.
    """
    return _scan_documents(documents.select("doc_id", "text"), rules, postings).select(
        "row.doc_id", "secrets"
    )


def _redact_text(text: Column, secrets: Column, mask: str) -> Column:
    """Replace each secret span with ``mask``, merging overlapping spans, in time linear in the text length."""

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(secrets, mask_span), ""), suffix)

    # Fixed-width UTF-32 can be sliced without scanning from the start, and lambda arguments are evaluated only once.
    max_ends = array_prepend(_prefix_scan(greatest, secrets["end"], size(secrets)), 0)
    return zip_with(array(encode(text, "UTF-32")), array(max_ends), apply_masks)[0]


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str = "[SECRET]",
    postings: DataFrame | None = None,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects with ``mask``, preserving all rows, columns and other texts."""
    scanned = _scan_documents(documents, rules, postings)
    text = when(
        size("secrets") > 0, _redact_text(col("text"), col("secrets"), mask)
    ).otherwise(col("row.text"))
    return scanned.select(
        *(
            (text if name == "text" else col("row")[name]).alias(name)
            for name in documents.columns
        )
    )
