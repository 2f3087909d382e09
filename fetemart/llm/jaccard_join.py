"""An exact Jaccard self-join on word shingles that uses parity sketches to group near-duplicates.

1. Identical texts are deduplicated into one set. Sets with too few shared shingles are pruned.
2. In each size band, a set's prefix is the rarest ``d + 1`` segments of its sketch, where ``d`` is the
   maximum distance to a match. By the pigeonhole principle, matching sets share a prefix segment.
3. Sets with a segment in their prefix join the candidate group of its pivot, the most typical set
   containing it. Groups are stored as lists of sets, so candidate pairs are never materialized.
4. Groups are split into blocks, and each block is clustered together with the pivot. This connects
   a large cluster of near-duplicates in linear time. Only outliers, the sets still outside their
   group's largest component, must then be compared with its other blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fetemart.functions.arithmetic import has_multiple_values
from fetemart.llm.arrays import (
    SLICE_BYTES,
    from_binary_array,
    unique_within_rows,
    rebatch_by_bytes,
    to_binary_array,
)
from fetemart.llm.components import connected_components, with_components
from fetemart.llm.parity_sketch import Threshold, merge_similar_sets, segment_signatures
from fetemart.llm.shingle_census import count_shared_shingles
from fetemart.llm.tables import (
    select_id_and_text,
    join_narrow,
    join_skewed_totals,
    map_batches,
    map_texts,
    stored,
)
from fetemart.llm.words import split_words

# Approximate maximum number of shingles per block, regardless of how few sets it holds.
BLOCK_SHINGLES = 2_000_000

_SEGMENTS = (
    "set_id long, size long, shared long, band long, offers long, signature long"
)


def shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array. Whitespace and case folding are ASCII-only."""
    return unique_within_rows(*split_words(pc.ascii_lower(texts)).shingles(width))


def _distinct_sets(
    rows: DataFrame, doc_digests: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Return one row per distinct text, with its smallest ``doc_id``. Only linkable sets keep their shingles."""
    distinct = doc_digests.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    id_columns = {"holder": xxhash64("doc_id"), "set_id": monotonically_increasing_id()}
    distinct = stored(distinct.withColumns(id_columns))
    # Adding ``holder`` to the join key avoids skew from duplicate texts. Both joins below reuse one shuffle of the texts.
    join_keys = ["digest", "holder"]
    texts = rows.select("digest", xxhash64("doc_id").alias("holder"), "text")
    shingler = partial(shingle_sets, width)
    shingle_counts = count_shared_shingles(
        join_narrow(texts, distinct, join_keys),
        shingler,
        distinct.agg(F.sum("bytes")).first()[0] or 0,
    )

    size, shared = col("size"), col("shared")
    linkable = (
        (shared > 0)
        & threshold.reached(shared, size, shared)
        & col("doc_id").isNotNull()
    )
    # The smallest set id becomes the pivot, so its high bits favor texts with few unique shingles and many duplicates.
    pivot_rank = F.expr(
        "least(ceil(128 * (size - shared) / (size + 1)), 31) * 8 + 7 - least(floor(log2(copies)), 7)"
    )
    texts_with_counts = join_narrow(
        texts, distinct.join(shingle_counts, "set_id"), join_keys
    )
    sets = texts_with_counts.withColumn("text", when(linkable, col("text"))).select(
        (shiftleft(pivot_rank, 55) + col("set_id")).alias("set_id"),
        *("digest", "doc_id", "size", "shared"),
        linkable.alias("linkable"),
        map_texts(lambda batch: to_binary_array(*shingler(batch)), "binary").alias(
            "shingles"
        ),
    )
    return stored(sets.dropDuplicates(["set_id"]))


def _compute_segment_signatures(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "shingles", SLICE_BYTES // 8):
        shingles, bounds = from_binary_array(batch["shingles"], np.uint64)
        sketches, signatures = [], []
        for row, row_shingles in zip(
            batch.drop_columns("shingles").to_pylist(), np.split(shingles, bounds[1:-1])
        ):
            for band in threshold.bands(row["size"], row["shared"]):
                prefix_length = threshold.greatest_difference(row["shared"], band) + 1
                sketches.append({**row, "band": band, "offers": prefix_length})
                signatures.append(
                    segment_signatures(
                        row_shingles, threshold.segment_count(band), prefix_length
                    )
                )
        sketch_indices = np.repeat(
            np.arange(len(sketches)),
            [len(band_signatures) for band_signatures in signatures],
        )
        yield pa.RecordBatch.from_pylist(sketches).take(sketch_indices).append_column(
            "signature", np.concatenate(signatures)
        )


def _candidate_groups(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``pivot``, ``set_id`` and ``size`` so that any two matching sets share a group, as member or pivot."""
    sets = sets.select("set_id", "size", "shared", "shingles")
    segments = map_batches(
        sets, partial(_compute_segment_signatures, threshold), _SEGMENTS
    )
    signature_stats = segments.groupBy("signature").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.min("set_id").alias("pivot"),
    )
    rarest_first = Window.partitionBy("set_id", "band").orderBy(
        asc_nulls_first("holders"), "signature"
    )
    return stored(
        join_skewed_totals(
            segments, signature_stats.filter("holders > 1"), "signature", "left"
        )
        .withColumn("place", row_number().over(rarest_first))
        .filter("place <= offers AND set_id != pivot")
        .filter(threshold.reached(col("shared"), col("size"), col("smallest")))
        .select("pivot", "set_id", "size")
        .distinct()
    )


def _link_tiles(seats: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Cluster the sets that ``seats`` assigns to each tile, linking each ``node`` to the smallest in its cluster."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probing", "descending"), ("set_id", "ascending")])
        nodes, initial_labels = np.unique(tile["node"].to_numpy(), return_inverse=True)
        labels = merge_similar_sets(
            *from_binary_array(tile["shingles"], np.uint64),
            initial_labels,
            pc.sum(tile["probing"]).as_py(),
            threshold,
        )
        return pa.table({"node": nodes[initial_labels], "root": nodes[labels]}).filter(
            labels != initial_labels
        )

    tiles = seats.join(sets.select("set_id", "node", "shingles"), "set_id").groupBy(
        "pivot", "block", "party"
    )
    return tiles.applyInArrow(link_tile, "node long, root long")


def _assign_tiles(
    df: DataFrame,
    block: str,
    party: str = "0",
    probing: bool = True,
    set_id: str = "set_id",
) -> DataFrame:
    """Assign sets to tiles using SQL expressions.

    A tile is one block of a candidate group, optionally paired with one partition (``party``) of its outliers.
    """
    column_exprs = {
        "set_id": set_id,
        "block": block,
        "party": party,
        "probing": probing,
    }
    return df.selectExpr(
        "pivot", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def _cluster_sets(
    sets: DataFrame, known_links: DataFrame, threshold: Threshold, block_sets: int
) -> DataFrame:
    """Return the ``connected_components`` of the ids, using ``known_links`` and all links between similar sets."""
    hash_bucket = "pmod(xxhash64(set_id), {})".format
    all_buckets = "explode(sequence(0, {} - 1))".format
    num_buckets = ceil(
        greatest(count("*") / block_sets, F.sum("size") / BLOCK_SHINGLES)
    )
    candidates = _candidate_groups(sets, threshold)
    block_counts = candidates.groupBy("pivot").agg(num_buckets.alias("blocks"))
    members = join_skewed_totals(candidates, block_counts, "pivot")
    assignments = _assign_tiles(members, hash_bucket("blocks")).union(
        _assign_tiles(block_counts, all_buckets("blocks"), set_id="pivot")
    )
    intra_block_links = _link_tiles(
        assignments, sets.withColumnRenamed("doc_id", "node"), threshold
    )
    components = connected_components(intra_block_links.union(known_links))

    sets = with_components(sets, "doc_id", components).withColumnRenamed(
        "component_id", "node"
    )
    multi_block_members = stored(
        members.filter("blocks > 1").join(sets.select("set_id", "node"), "set_id")
    )
    component_sizes = multi_block_members.groupBy("pivot", "node").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "node"))["node"].alias("largest")
    )
    outliers = stored(
        join_skewed_totals(multi_block_members, largest, "pivot").filter(
            "node != largest"
        )
    )
    if outliers.isEmpty():
        return components
    partition_counts = outliers.groupBy("pivot").agg(num_buckets.alias("parties"))
    probe_side = _assign_tiles(
        join_skewed_totals(outliers, partition_counts, "pivot"),
        all_buckets("blocks"),
        hash_bucket("parties"),
    )
    build_side = _assign_tiles(
        join_skewed_totals(multi_block_members, partition_counts, "pivot"),
        hash_bucket("blocks"),
        all_buckets("parties"),
        probing=False,
    )
    return connected_components(
        components.union(_link_tiles(probe_side.union(build_side), sets, threshold))
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    block_sets: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents link if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``similarity`` (inclusive). No link is missed at any size. Shingles are compared by 64-bit
    hashes. Below a similarity of about 0.6 the sketches prune little, and the join becomes slow.

    A text shorter than ``width`` words has one shingle. A null text, or one without words, has no
    shingles and no links. Duplicate rows are preserved, and texts sharing an id pool their links. A row
    with a null id has no links and a null component. Other columns are ignored, and empty input
    produces empty output.
    """
    threshold = Threshold.of(similarity)
    rows = select_id_and_text(documents).withColumn(
        "digest", unhex(sha2(coalesce("text", lit("")), 256))
    )
    doc_digests = stored(
        rows.select("doc_id", "digest", zeroifnull(octet_length("text")).alias("bytes"))
    )
    sets = _distinct_sets(rows, doc_digests, width, threshold)
    roots = sets.select("digest", col("doc_id").alias("root"), "size")
    # Exact duplicates skip the graph and inherit their root's component. Only ids with multiple texts need extra links.
    multi_text_ids = (
        doc_digests.groupBy("doc_id")
        .agg(has_multiple_values(xxhash64("digest")).alias("several"))
        .filter("several")
    )
    shared_id_links = (
        join_skewed_totals(doc_digests, multi_text_ids, "doc_id")
        .join(roots, "digest")
        .filter("size > 0")
        .select("doc_id", "root")
    )
    components = _cluster_sets(
        sets.filter("linkable"), shared_id_links, threshold, block_sets
    )
    node = F.expr("IF(size > 0 AND doc_id IS NOT NULL, root, doc_id)")
    clustered = with_components(
        doc_digests.join(roots, "digest").withColumn("node", node), "node", components
    )
    return clustered.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    canonical_ids = near_duplicate_groups(documents, similarity, width).filter(
        "doc_id = component_id"
    )
    canonical_ids = stored(canonical_ids.groupBy("doc_id").count())
    rows = documents.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    unique_id_rows, duplicate_id_rows = (
        join_narrow(rows, canonical_ids.filter(condition), "doc_id")
        for condition in ("count = 1", "count > 1")
    )
    deduplicated = unique_id_rows.select("row").union(
        rows.filter("doc_id IS NULL").select("row")
    )
    if not canonical_ids.filter("count > 1").isEmpty():
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id")
            .agg(min_by("row", struct("row.text")))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")
