"""An inverted index from trigrams to documents, built and searched in Spark SQL.

A posting consists of a ``trigram``, a ``block`` of 64 consecutive IDs, and a ``members`` bitmap of the
block's documents that contain the trigram. No trigram is too common to index, and intersection and
union are bitwise AND and OR. The postings are a regular table that can be persisted.
"""

import re
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
)

from fetemart.llm.trigram_query import AllOf, Query, trigrams_in
from fetemart.operators.frames import with_pushdown_barrier


def id_block() -> Column:
    """Return the block of a row's ``doc_id``. A null ID is treated as 0, which can only add false positives."""
    return expr("shiftright(zeroifnull(CAST(doc_id AS long)), 6)")


def id_bit() -> Column:
    """Return the bitmask of a row's ``doc_id`` within its block."""
    return expr("shiftleft(1L, CAST(zeroifnull(CAST(doc_id AS long)) & 63 AS int))")


def _trie_pattern(strings: Collection[str]) -> str:
    """Build a regex for equal-length strings that tests each common prefix only once."""
    if all(len(string) == 1 for string in strings):
        return f"[{re.escape(''.join(sorted(strings)))}]"
    by_prefix = groupby(sorted(strings), lambda string: string[0])
    branches = (
        re.escape(prefix) + _trie_pattern([string[1:] for string in group])
        for prefix, group in by_prefix
    )
    return f"(?:{'|'.join(branches)})"


def build_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings for all lowercased printable ASCII trigrams in ``text``, or only for ``trigrams`` if given."""
    if trigrams is None:
        pattern = "(?=([ -~]{3}))"
    else:
        prefilter = "".join(
            _trie_pattern({trigram[i] for trigram in trigrams}) for i in range(3)
        )
        pattern = f"(?i)(?={prefilter})(?=({_trie_pattern(trigrams)}))"
    matches = array_distinct(regexp_extract_all("text", lit(pattern), 1))
    pairs = documents.select(
        explode(matches).alias("trigram"),
        id_block().alias("block"),
        id_bit().alias("member"),
    )
    return pairs.groupBy(lower("trigram").alias("trigram"), "block").agg(
        bit_or("member").alias("members")
    )


def find_candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with ``candidates``, one bitmap of matches per query. No query may be ``MATCH_ALL``."""
    trigrams = sorted(set().union(*map(trigrams_in, queries)))

    def to_bitmap_sql(query: Query) -> str:
        if isinstance(query, str):
            return f"members[{trigrams.index(query)}]"
        return f"({(' & ' if isinstance(query, AllOf) else ' | ').join(sorted(map(to_bitmap_sql, query.parts)))})"

    by_trigram = map_from_entries(collect_list(struct("trigram", "members"))).alias(
        "by_trigram"
    )
    blocks = with_pushdown_barrier(
        postings.filter(col("trigram").isin(trigrams)).groupBy("block").agg(by_trigram)
    )
    members = transform(
        lit(trigrams),
        lambda trigram: coalesce(try_element_at("by_trigram", trigram), lit(0)),
    )
    candidates = f"array({', '.join(map(to_bitmap_sql, queries))}) AS candidates"
    return blocks.select("block", members.alias("members")).selectExpr(
        "block", candidates
    )
