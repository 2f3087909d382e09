"""Exact near-duplicate search over embeddings, using PCA-ordered blocks and tiled comparisons.

Vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates
most of it in the leading dimensions. They are sorted into blocks by those dimensions, and only pairs
of blocks (tiles) with nearby bounding boxes are compared. Each tile accumulates dot products a few
dimensions at a time. The remaining dimensions can add at most the product of the two suffix norms,
so most vectors are pruned early.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    mode,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fetemart.llm.arrays import run_starts
from fetemart.llm.components import (
    connected_components,
    label_components,
    with_components,
)
from fetemart.llm.tables import map_batches, stored

# Leading dimensions used for sorting and bounding boxes, and for a tile's first pruning step.
BOUNDING_BOX_DIMENSIONS = 8
INITIAL_PREFIX_DIMENSIONS = 16

# Bounds are computed in single precision. This margin covers their rounding error.
PRUNING_MARGIN = 1e-3

_BLOCK_SCHEMA = "kind string, low array<float>, high array<float>, ids binary, copies binary, exact binary, rotated binary"
_VALID_VECTOR_SQL = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two to avoid overflow and underflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the rows and project them onto ``axes``. The projection is skipped if the dimensions differ."""
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    ).astype(np.float32)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return, as columns, the principal axes of the normalized ``vector`` values with the most common length."""
    dim = vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 0

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _l2_normalize(_to_scaled_matrix(batch["vector"]))]
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": flat_indices, "part": moments.ravel()[flat_indices]}
        )

    partial_sums = map_batches(
        vectors.select("vector").filter(size("vector") == dim),
        accumulate_moments,
        "cell long, part double",
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("part").toArrow().columns
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[flat_indices.to_numpy()] = totals.to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _grid_cells(axes: np.ndarray, cell_size: float, vectors: pa.Array) -> pa.Array:
    """Return each vector's row-major cell index in a grid over the leading dimensions."""
    cells = np.zeros(len(vectors), np.int64)
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        leading = _project_onto_axes(
            _to_scaled_matrix(vectors.filter(lengths == length)),
            axes[:, :BOUNDING_BOX_DIMENSIONS],
        )[:, :BOUNDING_BOX_DIMENSIONS]
        coords = np.minimum((leading + 1) / cell_size, 127).astype(np.int64)
        cells[lengths == length] = coords @ 128 ** np.arange(coords.shape[1])[::-1]
    return pa.array(cells)


def _split_into_blocks(
    axes: np.ndarray, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kind_starts = np.flatnonzero(
            run_starts(batch["kind"].dictionary_encode().indices.to_numpy())
        )
        for start, end in pairwise([*kind_starts, len(batch)]):
            for indices in np.array_split(
                np.arange(start, end), math.ceil((end - start) / block_rows)
            ):
                block = batch.take(indices)
                exact = _to_scaled_matrix(block["vector"])
                rotated = _project_onto_axes(exact, axes)
                bbox = {
                    "low": [rotated.min(axis=0)[:BOUNDING_BOX_DIMENSIONS]],
                    "high": [rotated.max(axis=0)[:BOUNDING_BOX_DIMENSIONS]],
                }
                arrays = _Block(
                    block["first_id"].to_numpy(),
                    block["copies"].to_numpy(),
                    exact,
                    rotated,
                )
                serialized = {
                    name: [array.tobytes()] for name, array in vars(arrays).items()
                }
                yield pa.record_batch({"kind": block["kind"][:1], **bbox, **serialized})


@dataclass(frozen=True)
class _Block:
    """Distinct vectors of one ``kind`` (label and length), in full precision and as rotated unit vectors."""

    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray

    @classmethod
    def of(cls, serialized: pa.StructScalar) -> "_Block":
        buffers = (field.as_buffer() for field in serialized.values())
        ids, copies, exact, rotated = map(
            np.frombuffer, buffers, (np.int64, np.int64, np.float64, np.float32)
        )
        return cls(
            ids, copies, exact.reshape(len(ids), -1), rotated.reshape(len(ids), -1)
        )


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, min_cosine: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the unit vectors on each side that may reach ``min_cosine`` under the suffix-norm bound.

    If ``same`` is true, both sides are the same set and each row is paired only with later rows.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    partial_dots = np.zeros((len(left), len(right)), left.dtype)
    if same:
        partial_dots[np.tri(len(left), dtype=bool)] = -np.inf
    start = 0
    while start < left.shape[1] and len(rows):
        end = max(INITIAL_PREFIX_DIMENSIONS, 2 * start)
        partial_dots += left[rows, start:end] @ right[columns, start:end].T
        suffix_bound = np.outer(
            np.linalg.norm(left[rows, end:], axis=1),
            np.linalg.norm(right[columns, end:], axis=1),
        )
        is_candidate = partial_dots + suffix_bound >= min_cosine
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[np.ix_(row_mask, column_mask)]
        start = end
    return rows, columns


def _compare_blocks(
    left_block: _Block, right_block: _Block, same: bool, threshold: float
) -> pa.RecordBatch:
    """Return each matched vector's link count and the smallest id in its component, both local to this tile."""
    rows, columns = find_candidate_rows(
        left_block.rotated, right_block.rotated, threshold - PRUNING_MARGIN, same
    )
    left = left_block.exact[rows]
    right = right_block.exact[columns]
    cosines = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    linked = (cosines >= threshold) & (rows[:, None] < columns if same else True)
    ids, nodes = np.unique(
        np.append(left_block.ids[rows], right_block.ids[columns]), return_inverse=True
    )
    src, dst = np.nonzero(linked)
    roots = label_components(len(ids), nodes[src], nodes[len(rows) + dst])
    counts = np.append(
        linked @ right_block.copies[columns], left_block.copies[rows] @ linked
    )
    return pa.record_batch(
        {"first_id": ids[nodes], "root": ids[roots[nodes]], "links": counts}
    ).filter(counts > 0)


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, same in zip(*batch.columns):
            yield _compare_blocks(
                _Block.of(left), _Block.of(right), same.as_py(), threshold
            )


def _candidate_tiles(blocks: DataFrame, max_distance: float) -> DataFrame:
    """Pair blocks of one kind whose bounding boxes are within ``max_distance``, binning the join on the first axis."""
    bins = sequence(
        floor(get("low", 0) / max_distance), floor(get("high", 0) / max_distance) + 1
    )
    left = blocks.select(
        "kind", "block", "low", "high", explode(bins).alias("slab")
    ).alias("a")
    right = blocks.select(
        "kind", "block", "low", "high", get(bins, 0).alias("slab")
    ).alias("b")
    gaps = (
        f"get(a.low, {i}) - get(b.high, {i}), get(b.low, {i}) - get(a.high, {i})"
        for i in range(BOUNDING_BOX_DIMENSIONS)
    )
    pairs = (
        left.join(right, ["kind", "slab"])
        .filter("(a.low[0], a.block) <= (b.low[0], b.block)")
        .filter(
            expr(" + ".join(f"pow(greatest({gap}, 0), 2)" for gap in gaps))
            <= max_distance**2
        )
        .selectExpr(
            "a.block AS one_block",
            "b.block AS other_block",
            "a.block = b.block AS same",
        )
    )
    payloads = blocks.select("block", struct("ids", "copies", "exact", "rotated"))
    for side in ("one", "other"):
        pairs = pairs.join(
            payloads.toDF(f"{side}_block", side).hint("merge"), f"{side}_block"
        )
    return pairs.select("one", "other", "same")


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Link same-label rows (``vec_id``, ``embedding``, ``label``) with cosine similarity of at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its
    own). The search is exhaustive, links are verified in double precision, and the threshold is
    inclusive. Identical vectors are deduplicated before comparison.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths never link. Duplicate rows count
    as extra copies, and different vectors sharing an id pool their links. Other columns are ignored,
    and empty input produces empty output.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    kind = expr(
        f"IF(vec_id IS NOT NULL AND {_VALID_VECTOR_SQL}, concat(size(vector), ':', CAST(label AS string)), NULL)"
    )
    rows = rows.select("vec_id", kind.alias("kind"), "vector")
    by_vector = rows.dropna(subset="kind").groupBy("kind", "vector")
    distinct = stored(
        by_vector.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )

    axes = principal_axes(distinct)
    max_distance = math.sqrt(2 - 2 * (threshold - PRUNING_MARGIN))
    cell = arrow_udf(lambda vectors: _grid_cells(axes, max_distance, vectors), "long")(
        "vector"
    )
    ordered = distinct.withColumn("cell", cell).orderBy("kind", "cell", "first_id")
    blocks = map_batches(
        ordered, partial(_split_into_blocks, axes, block_rows), _BLOCK_SCHEMA
    )
    tiles = _candidate_tiles(
        stored(blocks.withColumn("block", monotonically_increasing_id())), max_distance
    )
    matches = stored(
        map_batches(
            tiles,
            partial(_compare_tiles, threshold),
            "first_id long, root long, links long",
        )
    )

    digest = F.array(xxhash64("kind", "vector"), xxhash64("vector", "kind")).alias(
        "digest"
    )
    components = connected_components(matches.select("first_id", "root"))
    clustered = with_components(
        distinct.select(digest, "first_id", "copies"), "first_id", components
    )
    clustered = clustered.join(
        matches.groupBy("first_id").agg(F.sum("links").alias("links")),
        "first_id",
        "left",
    )
    row_digests = rows.select(
        "vec_id", when(col("kind").isNotNull(), digest).alias("digest")
    )
    return row_digests.join(clustered, "digest", "left").selectExpr(
        "vec_id",
        "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )
