"""Exact k-nearest-neighbour (KNN) imputation without an all-pairs comparison.

The distance between two rows uses the standardised features present in both, scaled up to account for
missing ones. The search runs on distinct query points. Donors (rows with a known target) are sorted in
Z-order and packed into trees, one per combination of a query's non-null features and the subset that
the donors share. Each node stores its donors' bounding box and one representative; each leaf is a donor.

All queries traverse the trees together, level by level. The distance to the fifth nearest representative
bounds the search radius, and nodes whose bounding box lies outside it are pruned. The radius shrinks at
each level, so even a query far from all donors visits only those on the side nearest to it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nth_value,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fetemart.functions.arithmetic import mean
from fetemart.operators.dedup import top_per_group
from fetemart.operators.lookup import is_broadcastable, lookup, shuffle_partitions
from fetemart.operators.numbering import rank_rows
from fetemart.sources.scratch import materialize

NEIGHBOURS = 5

# The branching factor is 2 ** BRANCHING_BITS.
BRANCHING_BITS = 3

_ABSENT = -1

# Distances equal to nine decimal places are ties, broken by the lowest row_no.
_TIE_RESOLUTION = 1e-9


@dataclass(frozen=True)
class _FeatureAxis:
    """A feature stored in fixed point, as integer hundredths above its minimum, so differences are exact."""

    index: int
    feature: str
    lowest: float
    extent: float
    deviation: float

    @property
    def own(self) -> str:
        return f"_own_{self.index}"

    @property
    def donor(self) -> str:
        return f"_donor_{self.index}"

    @property
    def box(self) -> tuple[str, str]:
        return f"_low_{self.index}", f"_high_{self.index}"

    def coordinate(self) -> Column:
        hundredths = rint(col(self.feature).cast("double") * 100 - self.lowest)
        return coalesce(hundredths.cast("bigint"), lit(_ABSENT))


class _FeatureSpace:
    """Builds and searches the donor trees over a set of feature axes."""

    def __init__(self, axes: Sequence[_FeatureAxis]):
        self.axes = axes
        self.point = [axis.own for axis in axes]

    def pattern(self, coordinate_cols: Sequence[str]) -> Column:
        """Return a bitmask of the coordinates present in a row, one bit per axis."""
        return expr(
            " + ".join(
                f"IF({name} = {_ABSENT}, 0, {1 << bit})"
                for bit, name in enumerate(coordinate_cols)
            )
        )

    def seen_from(self, donors_df: DataFrame, patterns: Sequence[int]) -> DataFrame:
        """Return the candidate donors for each feature bitmask in ``patterns``.

        Donors with identical values for those features are equidistant from any query with that
        pattern, so only the first ``NEIGHBOURS`` of them can ever be selected.
        """
        donor_cols = [axis.donor for axis in self.axes]
        masked_coordinates = {
            axis.donor: when(
                getbit("_pattern", lit(axis.index)) == 1, col(axis.donor)
            ).otherwise(_ABSENT)
            for axis in self.axes
        }
        masked_df = (
            _limit_donors(donors_df, donor_cols)
            .withColumn("_pattern", explode(lit(list(patterns)).cast("array<int>")))
            .withColumns(masked_coordinates)
            .filter(array_max(array(*donor_cols)) != _ABSENT)
        )
        tree_id = shiftleft("_pattern", len(self.axes)) + self.pattern(donor_cols)
        return _limit_donors(masked_df, ["_pattern", *donor_cols]).withColumn(
            "_tree", tree_id
        )

    def branches(self, donors_df: DataFrame, height: int) -> DataFrame:
        """Build each node's ``_children``, keyed by ``_tree``, ``_level`` and ``_node``. Level 0 children are leaves."""
        max_stddev = max(axis.deviation for axis in self.axes)
        cell_exprs = [
            f"CAST({axis.donor} * {max_stddev / axis.deviation}D AS bigint)"
            for axis in self.axes
        ]
        top_bit = min(
            62,
            int(
                max(axis.extent * max_stddev / axis.deviation for axis in self.axes)
            ).bit_length(),
        )
        interleaved_bits = " + ".join(
            f"getbit({cell}, bit) * {1 << index}"
            for index, cell in enumerate(cell_exprs)
        )
        z_order = expr(f"transform(sequence({top_bit}, 0), bit -> {interleaved_bits})")
        leaves_df = rank_rows(
            donors_df, [z_order, "row_no"], "_leaf", start=0, by=["_tree"]
        )

        representative_aggs = [
            min_by(name, "_leaf").alias(name)
            for name in ("row_no", "value", *(a.donor for a in self.axes))
        ]
        bbox_aggs = [
            agg_fn(axis.donor).alias(name)
            for axis in self.axes
            for agg_fn, name in zip((F.min, F.max), axis.box)
        ]
        nodes_df = (
            leaves_df.withColumn("_level", explode(sequence(lit(0), lit(height - 1))))
            .groupBy(
                "_tree",
                "_level",
                expr(f"shiftright(_leaf, {BRANCHING_BITS} * _level) AS _node"),
            )
            .agg(*representative_aggs, *bbox_aggs)
        )
        children = collect_list(
            struct(*nodes_df.drop("_tree", "_level").columns)
        ).alias("_children")
        return nodes_df.groupBy(
            "_tree", "_level", shiftright("_node", BRANCHING_BITS).alias("_node")
        ).agg(children)

    def at_roots(self, points_df: DataFrame) -> DataFrame:
        """Pair each query point with the root of every tree whose donors share at least one of its features."""
        num_axes = len(self.axes)
        submasks_expr = (
            f"filter(sequence(1, {2**num_axes - 1}), part -> part & _pattern = part)"
        )
        tree_ids_expr = f"explode(transform({submasks_expr}, part -> shiftleft(_pattern, {num_axes}) + part)) AS _tree"
        return points_df.withColumn("_pattern", self.pattern(self.point)).selectExpr(
            *self.point, tree_ids_expr, "0L AS _node"
        )

    def meet(self, frontier_df: DataFrame, branches_df: DataFrame) -> DataFrame:
        """Return the frontier's children, with the ``distance`` to their representative and ``_gap`` to their bounding box."""

        def build_distance_expr(difference_fn: Callable[[_FeatureAxis], str]) -> str:
            shared_flags = [
                f"CAST({axis.donor} != {_ABSENT} AS int)" for axis in self.axes
            ]
            scaled_diffs = (
                f"({difference_fn(axis)}) / {axis.deviation}D" for axis in self.axes
            )
            squared_diffs = (
                f"{flag} * pow({diff}, 2)"
                for flag, diff in zip(shared_flags, scaled_diffs)
            )
            # The target counts as one additional feature that the two rows do not share.
            return f"sqrt({len(self.axes) + 1} / ({' + '.join(shared_flags)}) * ({' + '.join(squared_diffs)}))"

        probe_df = frontier_df.select(
            *self.point, "_tree", "_node", F.hash(*self.point).alias("_spread")
        )
        if not is_broadcastable(branches_df):
            # Every node near a root is a hot key. Materialize so hot key sampling does not recompute the traversal.
            probe_df = materialize(probe_df)
        children_df = lookup(probe_df, branches_df, ["_tree", "_node"], "_spread")
        return children_df.select(*self.point, "_tree", inline("_children")).selectExpr(
            *(*self.point, "_tree", "_node", "row_no", "value"),
            build_distance_expr(lambda axis: f"{axis.own} - {axis.donor}")
            + " AS distance",
            build_distance_expr(
                lambda axis: f"greatest({axis.box[0]} - {axis.own}, {axis.own} - {axis.box[1]}, 0)"
            )
            + " AS _gap",
        )

    def promising(
        self, candidates_df: DataFrame, approximation_factor: float
    ) -> DataFrame:
        """Keep each query's nodes with the nearest representatives, by ``_rank``, and any that may contain a closer donor."""
        quantised_distance = floor(col("distance") / _TIE_RESOLUTION + 0.5)
        window = Window.partitionBy(*self.point).orderBy("_nearness", "row_no")
        kth_distance = nth_value("distance", NEIGHBOURS).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            candidates_df.withColumn("_nearness", quantised_distance)
            .withColumns(
                {
                    "_rank": row_number().over(window),
                    "_radius": kth_distance + 2 * _TIE_RESOLUTION,
                }
            )
            .filter(
                (col("_rank") <= NEIGHBOURS)
                | (col("_gap") * approximation_factor <= col("_radius"))
            )
        )


def _limit_donors(donors_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return top_per_group(donors_df, group_cols, ["row_no"], NEIGHBOURS).drop("rank")


def _weighted_mean(donors: Column, weight_fn: Callable[[Column], Column]) -> Column:
    def sum_over_donors(term_fn: Callable[[Column], Column]) -> Column:
        return aggregate(donors, lit(0.0), lambda acc, donor: acc + term_fn(donor))

    return try_divide(
        sum_over_donors(lambda donor: weight_fn(donor) * donor["value"]),
        sum_over_donors(weight_fn),
    )


def estimate_with_knn(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    approximation_factor: float = 1.0,
) -> DataFrame:
    """Return ``row_no``, the nearest ``donors`` and the imputed ``estimate`` for each row with a null ``target``.

    ``row_no`` must be unique and features must have at most two decimal places. The estimate is the
    inverse-distance weighted mean of the nearest donors, or the mean of those at distance 0 if there
    are any. A row that shares no feature with any donor gets the global mean. An
    ``approximation_factor`` above 1 also prunes nodes that are small relative to their distance; every
    returned donor is then within that factor of the true k-th nearest distance.
    """
    is_missing = isnull(target)
    scaled_features = [rint(col(name).cast("double") * 100) for name in features]
    stats = df.agg(
        mean(target).alias("fallback"),
        count(target).alias("donors"),
        collect_set(when(is_missing, array(*map(isnotnull, features)))).alias(
            "patterns"
        ),
        array(
            *(
                array(F.min(value), F.max(value), stddev_pop(value))
                for value in scaled_features
            )
        ).alias("ranges"),
    ).first()
    space = _FeatureSpace(
        [
            _FeatureAxis(
                index,
                feature,
                min_value or 0.0,
                (max_value or 0.0) - (min_value or 0.0),
                stddev or 100.0,
            )
            for index, (feature, (min_value, max_value, stddev)) in enumerate(
                zip(features, stats.ranges)
            )
        ]
    )
    patterns = [
        sum(is_present << index for index, is_present in enumerate(flags))
        for flags in stats.patterns
    ]

    donors_df = df.filter(~is_missing).select(
        "row_no",
        col(target).cast("double").alias("value"),
        *(axis.coordinate().alias(axis.donor) for axis in space.axes),
    )
    height = max(1, math.ceil(stats.donors.bit_length() / BRANCHING_BITS))
    branches_df = materialize(
        space.branches(space.seen_from(donors_df, patterns), height)
    )
    queries_df = df.filter(is_missing).select(
        "row_no", *(axis.coordinate().alias(axis.own) for axis in space.axes)
    )
    # Each query is tiny but is compared with hundreds of nodes, so input size must not determine the task count.
    frontier_df = space.at_roots(
        queries_df.select(*space.point)
        .distinct()
        .repartition(shuffle_partitions(df), *space.point)
    )
    for level in reversed(range(height)):
        frontier_df = space.promising(
            space.meet(frontier_df, branches_df.filter(col("_level") == level)),
            approximation_factor,
        )
    nearest_donors = sort_array(
        collect_list(struct("_rank", "row_no", "distance", "value"))
    ).alias("donors")
    neighbours_df = materialize(
        frontier_df.filter(col("_rank") <= NEIGHBOURS)
        .groupBy(*space.point)
        .agg(nearest_donors)
    )

    estimate = coalesce(
        _weighted_mean(
            col("donors"), lambda donor: (donor["distance"] == 0).cast("double")
        ),
        _weighted_mean(
            col("donors"), lambda donor: try_divide(lit(1.0), donor["distance"])
        ),
    )
    estimates_df = neighbours_df.withColumn("estimate", estimate)
    return lookup(queries_df, estimates_df, space.point).select(
        "row_no",
        coalesce("donors.row_no", array().cast("array<bigint>")).alias("donors"),
        coalesce("estimate", lit(stats.fallback)).alias("estimate"),
    )
