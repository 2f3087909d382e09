"""Small test corpora and brute-force reference implementations. All texts here are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "12 34 !?",
    "é",
    "🎉 İstanbul ǅ ß",
    "x" * 200_000,
]

# Column names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "row salt rank count size block bit kind words pairs weight place part position total digest holder set_id "
    "candidates secrets score target family paragraph shard slot curve_index component_id vector root x0 first"
).split()


def sample_folder(scale: str = "sf0.01") -> str:
    """Return the directory of sample corpus tables for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` as map columns, which would break any operator that read them by mistake."""
    return df.withColumns(
        {name: create_map(lit("not"), lit("yours")) for name in CLASHING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with three partitions and clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate ``num_words`` random words. Duplicates are unlikely."""
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + 1] = generate_words(rng, rng.choice([0, 1, 1, 2]))
    return words


def shingles(words: Sequence[str], shingle_size: int = 5) -> set[tuple[str, ...]]:
    """Return the set of word n-grams. Non-empty input shorter than ``shingle_size`` forms a single shingle."""
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def tokenize_ascii(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def jaccard_components(
    rows: Sequence[tuple], threshold_percent: int = 75, shingle_size: int = 5
) -> dict[int, int]:
    """Return the connected components of (id, text) rows, linking pairs whose Jaccard similarity meets the threshold."""
    shingle_sets = [
        (doc_id, shingles(tokenize_ascii(text), shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = (
        (id_a, id_b)
        for index, (id_a, a) in enumerate(shingle_sets)
        for id_b, b in shingle_sets[:index]
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    )
    return components(dict(shingle_sets), edges)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends any rows to Python workers."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
