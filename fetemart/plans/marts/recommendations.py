"""Service recommendations based on beneficiary, peer group and global satisfaction.

Events of the same type and power-of-two budget bucket form a peer group. A service's score is its
share of the beneficiary's own satisfaction, shrunk towards its share in the peer group of their
latest event, which is in turn shrunk towards its global share. Prior strengths are selected by
leave-one-out likelihood, so preferences are weighted by how well they predict bookings.

Beyond a beneficiary's own services, the top candidates are the peer group's top services, and beyond
those, the global top services. This avoids cross joining beneficiaries or groups with all services.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    struct,
    when,
)

from fetemart.functions.arithmetic import clamp, zero_if_null
from fetemart.functions.text import normalize_label, default_if_null
from fetemart.operators.dedup import last_per_key, top_per_group
from fetemart.operators.frames import inline_constants, drop_null_rows
from fetemart.operators.lookup import lookup
from fetemart.plans import entities
from fetemart.sources.schemas import (
    BENEFICIARY,
    EVALUATION,
    EVENT,
    RESERVATION,
    SERVICE,
)
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets

NUM_RECOMMENDATIONS = 5
GLOBAL_PEER_GROUP = "everyone"
NEUTRAL_RATING = 3

# Candidate weights for the prior at each level, as pseudo-counts of fully satisfied bookings.
PRIOR_STRENGTHS = tuple(4**power for power in range(10))

# The satisfaction sums used in scoring, mapped to their grouping keys.
_AGGREGATION_KEYS = {
    "overall": ["id_service"],
    "in_group": ["peer_group", "id_service"],
    "group_total": ["peer_group"],
    "own": ["id_beneficiary", "id_service"],
    "own_total": ["id_beneficiary"],
}


def _peer_group() -> Column:
    bit_length = length(F.bin(floor(when(col("budget") >= 1, col("budget")))))
    bucket_start = F.pow(2, bit_length - 1).cast("bigint")
    budget_label = concat(lit("budget from "), bucket_start.cast("string"))
    return concat_ws(
        ", ",
        default_if_null(normalize_label("type"), "any type"),
        default_if_null(budget_label, "any budget"),
    )


def _build_interactions(
    sheets: Sheets, events: DataFrame, services: DataFrame
) -> DataFrame:
    """Return reservations of existing services with positive ``satisfaction``, from 1/4 (rated 2) to 1 (rated 5)."""
    rated = sheets.last(EVALUATION).filter(isnotnull("rating"))
    ratings = last_per_key(rated, "id_reservation").select("id_reservation", "rating")
    offered_services = services.select("id_service", lit(True).alias("offered"))
    rating = clamp(coalesce("rating", lit(NEUTRAL_RATING)), 1, 5)
    positive_bookings = entities.enrich_reservations(
        sheets, id_reservation=ratings
    ).filter(~col("cancelled") & (rating > 1))
    enriched = entities.join_lookup_tables(
        positive_bookings,
        sheets,
        RESERVATION,
        id_service=offered_services,
        id_event=events.drop("row_no"),
    )
    return enriched.filter("offered").select(
        "id_beneficiary",
        "peer_group",
        "id_service",
        ((rating - 1) / 4).alias("satisfaction"),
    )


class _PreferenceModel:
    """Hierarchical shrinkage model that scores services from aggregated satisfaction."""

    def __init__(self, interactions: DataFrame):
        self.total = interactions.agg(F.sum("satisfaction")).first()[0] or 0
        self.sums = {
            name: materialize(
                interactions.groupBy(*keys).agg(F.sum("satisfaction").alias(name))
            )
            for name, keys in _AGGREGATION_KEYS.items()
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each missing satisfaction sum whose join keys are in ``df``, defaulting null or absent sums to 0."""
        enriched = df
        for name, keys in _AGGREGATION_KEYS.items():
            if name not in df.columns and set(keys) <= set(df.columns):
                id_hash = F.hash(
                    *(
                        column
                        for column in _AGGREGATION_KEYS["own"]
                        if column in df.columns
                    )
                )
                enriched = lookup(
                    enriched, self.sums[name], keys, spread_by=id_hash, keyed_like=df
                )
        return enriched.withColumns(
            {
                name: zero_if_null(name) if name in enriched.columns else lit(0)
                for name in _AGGREGATION_KEYS
            }
        )

    def score(
        self,
        peer_strength: Column | int,
        global_strength: Column | int,
        left_out: Column | int = 0,
    ) -> Column:
        """Return the smoothed satisfaction share, subtracting ``left_out`` from each sum added by ``attach``."""
        overall, in_group, group_total, own, own_total = (
            greatest(col(name) - left_out, lit(0)) for name in _AGGREGATION_KEYS
        )
        global_share = (overall + 1) / (self.total + 1)
        peer_share = (in_group + global_strength * global_share) / (
            group_total + global_strength
        )
        return (own + peer_strength * peer_share) / (own_total + peer_strength)

    def strengths(self, interactions: DataFrame) -> tuple[int, int]:
        """Grid search for the peer and global prior strengths that maximise leave-one-out log-likelihood."""
        param_grid = inline_constants(
            "personal int, collective int", product(PRIOR_STRENGTHS, PRIOR_STRENGTHS)
        )
        trials = self.attach(interactions).select("*", param_grid)
        likelihood = self.score(
            col("personal"), col("collective"), left_out=col("satisfaction")
        )
        log_likelihoods = trials.groupBy("personal", "collective").agg(
            F.round(avg(log(likelihood)), 6).alias("fit")
        )
        best_params = log_likelihoods.orderBy(
            desc("fit"), desc("personal"), desc("collective")
        ).first()
        return best_params[:2] if best_params else (1, 1)


def recommend_services(sheets: Sheets, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each beneficiary's top ``count`` services by ``rank``. Previously booked services may be included."""
    peer_group = _peer_group().alias("peer_group")
    services = sheets.last(SERVICE).select("id_service", "price")
    events = materialize(
        sheets.last(EVENT).select("row_no", "id_event", "id_beneficiary", peer_group)
    )
    interactions = materialize(_build_interactions(sheets, events, services))
    model = _PreferenceModel(interactions)
    score = model.score(*model.strengths(interactions))

    def select_top_services(
        df: DataFrame, group_key: str, limit: int = count
    ) -> DataFrame:
        return top_per_group(df, [group_key], [desc("score"), "id_service"], limit)

    global_top_rows = (
        model.sums["overall"].orderBy(desc("overall"), "id_service").take(count)
    )
    global_top_ids = lit([row.id_service for row in global_top_rows]).cast(
        "array<bigint>"
    )
    global_candidates = model.sums["group_total"].select(
        "peer_group", explode(global_top_ids).alias("id_service")
    )
    group_candidates = materialize(
        global_candidates.union(model.sums["in_group"].drop("in_group")).distinct()
    )
    group_top_services = select_top_services(
        model.attach(group_candidates).withColumn("score", score), "peer_group"
    )

    # Group recommendations and beneficiaries carry their sums, so only previously booked services need sum lookups.
    candidate_struct = struct("id_service", "overall", "in_group", "group_total")
    group_recommendations = materialize(
        group_top_services.groupBy("peer_group").agg(
            collect_list(candidate_struct).alias("best")
        )
    )
    fallback = array(*(struct(*map(lit, (*row, 0, 0))) for row in global_top_rows))
    candidate_columns = inline(
        coalesce(
            "best",
            fallback.cast(group_recommendations.schema["best"].dataType.simpleString()),
        )
    )

    latest_peer_groups = last_per_key(events, "id_beneficiary").select(
        "id_beneficiary", "peer_group"
    )
    beneficiaries = (
        sheets.last(BENEFICIARY)
        .select("id_beneficiary")
        .join(latest_peer_groups, "id_beneficiary", "left")
    )
    beneficiaries = materialize(
        beneficiaries.fillna(GLOBAL_PEER_GROUP).join(
            model.sums["own_total"], "id_beneficiary", "left"
        )
    )
    peer_candidates = lookup(
        beneficiaries, group_recommendations, "peer_group", spread_by="id_beneficiary"
    )
    peer_candidates = peer_candidates.select(
        *beneficiaries.columns, candidate_columns, lit(0.0).alias("own")
    )
    history_candidates = lookup(
        model.sums["own"], beneficiaries, "id_beneficiary", spread_by="id_service"
    )
    candidates = model.attach(peer_candidates).unionByName(
        model.attach(materialize(drop_null_rows(history_candidates, "peer_group")))
    )

    # A service can be in both candidate sets. Keep its higher score, which includes the beneficiary's own history.
    top_candidates = select_top_services(
        candidates.withColumn("score", score), "id_beneficiary", 2 * count
    )
    deduplicated = top_candidates.groupBy(
        "id_beneficiary", "peer_group", "id_service"
    ).agg(F.max("score").alias("score"))
    recommendations = select_top_services(deduplicated, "id_beneficiary")
    with_prices = lookup(
        recommendations,
        services,
        "id_service",
        spread_by="id_beneficiary",
        keyed_like=peer_candidates,
    )
    return with_prices.select(
        "id_beneficiary", "rank", "id_service", "price", "peer_group", "score"
    )


def service_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend five services to each beneficiary, from their own bookings and ratings and those of similar events."""
    return recommend_services(Sheets.exported(spark, source_dir))
