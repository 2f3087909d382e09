"""DuckDB reference queries for the exact searches, using brute-force all-pairs comparison."""

from string import ascii_lowercase, ascii_uppercase


def _shingles(table: str, key: str, words_expr: str) -> str:
    """Build SQL for each row's distinct five-word shingles. A shorter text yields a single shingle."""
    return f"""
        SELECT DISTINCT {key}, array_to_string(list(word) OVER following, ' ') AS shingle
        FROM (
            SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
            FROM (SELECT {key}, {words_expr} AS words FROM {table})
        )
        WINDOW following AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(total - 4, 1)"""


_WHITESPACE_WORDS_SQL = rf"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

# Connected components, labelled by smallest reachable node. ``links`` must contain each edge in both directions.
_COMPONENTS_CTE = """
    reach(node, reached) AS (
        SELECT node, other FROM links
        UNION
        SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.reached
    ),
    components AS (SELECT node, min(reached) AS smallest FROM reach GROUP BY node)"""

EMBEDDING_NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x != 0 FOR x IN embedding])
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id AS node, b.vec_id AS other
        FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id != b.vec_id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
    ),{_COMPONENTS_CTE}
    SELECT vec_id,
           (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
           coalesce(smallest, vec_id) AS component_id,
           component_id = vec_id AS kept
    FROM embeddings LEFT JOIN components ON components.node = vec_id"""

TEXT_NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE shingles AS MATERIALIZED ({_shingles("documents", "doc_id", _WHITESPACE_WORDS_SQL)}),
    sets AS (SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS node, b.doc_id AS other
        FROM sets a JOIN sets b USING (shingle)
        GROUP BY a.doc_id, a.size, b.doc_id, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),{_COMPONENTS_CTE}
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
           coalesce(smallest, doc_id) AS component_id
    FROM documents LEFT JOIN components ON node = doc_id"""

BENCHMARK_LEAKS_SQL = f"""
    WITH held AS ({_shingles("documents", "doc_id", _PLAIN_WORDS_SQL)}),
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
        FROM ({_shingles("benchmark", "item_id", _PLAIN_WORDS_SQL)})
    )
    SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, item_shingles
    HAVING containment >= 0.5"""
