"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries are case-insensitive
and use only printable ASCII. Unsupported syntax adds no constraint, so a query may produce false
positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of alternatives to enumerate. A subpattern with more is treated as unknown.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches everything if there are none."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def _combine_queries(
    operator: type[AllOf] | type[AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, operator) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else operator(parts)


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _contains_any_query(strings: set[str]) -> Query:
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (string[i : i + 3] for i in range(len(string) - 2)))
            for string in strings
        ),
    )


def _union_strings(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    result: set[str] = set()
    for strings in alternatives:
        if strings is None or len(result := result | strings) > MAX_EXACT_STRINGS:
            return None
    return result


def _concat_strings(parts: Iterable[set[str] | None]) -> set[str] | None:
    result = {""}
    for part in parts:
        if (
            part is None
            or len(result := {prefix + suffix for prefix in result for suffix in part})
            > MAX_EXACT_STRINGS
        ):
            return None
    return result


def _exact_strings(node: tuple) -> set[str] | None:
    """Return all lowercased strings that a parsed regex node matches, or None if unknown or too many."""
    match node:
        case (syntax.LITERAL, code):
            return {chr(code).lower()} if 0x20 <= code < 0x7F else None
        case (syntax.RANGE, (first, last)):
            return _union_strings(
                _exact_strings((syntax.LITERAL, code))
                for code in range(first, last + 1)
            )
        case (syntax.IN, members):
            return _union_strings(map(_exact_strings, members))
        case (syntax.BRANCH, (_, branches)):
            return _union_strings(
                _concat_strings(map(_exact_strings, branch)) for branch in branches
            )
        case (syntax.SUBPATTERN, (*_, inner)):
            return _concat_strings(map(_exact_strings, inner))
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT,
            (min_repeats, max_repeats, inner),
        ) if (
            max_repeats <= MAX_EXACT_STRINGS
        ):
            inner_strings = _concat_strings(map(_exact_strings, inner))
            return _union_strings(
                _concat_strings([inner_strings] * count)
                for count in range(min_repeats, max_repeats + 1)
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
    return None


def _node_query(node: tuple) -> Query:
    match node:
        case (syntax.BRANCH, (_, branches)):
            return _combine_queries(AnyOf, map(_sequence_query, branches))
        case (syntax.SUBPATTERN, (*_, inner)):
            return _sequence_query(inner)
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, _, inner),
        ) if min_repeats:
            return _sequence_query(inner)
    return MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    clauses, current_strings = [], {""}
    for node in nodes:
        node_strings = _exact_strings(node)
        if extended := _concat_strings([current_strings, node_strings]):
            current_strings = extended
        else:
            clauses += [_contains_any_query(current_strings), _node_query(node)]
            current_strings = node_strings or {""}
    return _combine_queries(AllOf, [*clauses, _contains_any_query(current_strings)])


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for this Java regex."""
    # Python parses nested character classes and the Unicode flag differently from Java, and rejects some Java escapes.
    if re.search(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*u", pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL
