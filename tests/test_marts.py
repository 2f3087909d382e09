import random
from datetime import date

from fetemart.plans.marts import recommendations
from fetemart.plans.marts.market_demand import market_demand_load
from fetemart.plans.marts.sql import BOOKED_SERVICES_SQL
from fetemart.sources.schemas import MARKET_DEMAND
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store
from tests.support import (
    EARLY_DROP_DATE,
    connect_duckdb,
    query_duckdb,
    stamp,
    write_exports,
)

TODAY = date(2025, 1, 1)


def test_market_index_is_compared_with_internal_events(spark, tmp_path):
    event_dates = [
        date(2024, 1, 5),
        date(2024, 1, 6),
        date(2024, 1, 7),
        date(2024, 2, 1),
    ]
    events = [
        {"id_event": str(i), "type": "Ball", "event_date": stamp(day)}
        for i, day in enumerate(event_dates)
    ]
    # Synthetic feed with two readings scraped twice and two malformed readings.
    feed = [
        ("ball", "Aland", "2024-01-01", "10", "search", "2024-03-02 10:00:00"),
        (" BALL", "ALAND ", "2024-01-01", "99", "Search", "2024-03-01 10:00:00"),
        ("ball", "Aland", "2024-01-02", "31", "search"),
        ("ball", "Aland", "2024-01-02", "30", "search"),
        ("ball", "Aland", "2024-02-01", "50", "search"),
        ("ball", "Aland", "2024-03-01", "10", "search"),
        ("ball", "Aland", "2024-02-30", "70", "search"),
        ("ball", "Aland", "2024-02-02", "high", "search"),
    ]
    readings = [dict(zip(MARKET_DEMAND.columns, row)) for row in feed]
    input_dir = write_exports(
        tmp_path / "in", stg_event=events, stg_market_demand=readings
    )
    for _ in range(2):
        report_df = market_demand_load(spark, input_dir, f"{tmp_path}/out").drop(
            "event_type", "country"
        )
    assert sorted(report_df.collect()) == [
        (date(2024, 1, 1), 2, 20, 3, 60, -40),
        (date(2024, 2, 1), 1, 50, 1, 20, 30),
        (date(2024, 3, 1), 1, 10, 0, 0, 10),
    ]
    assert Store(spark, f"{tmp_path}/out").read(MARKET_DEMAND.name).count() == len(feed)


def count_holdout_hits(spark, monkeypatch, input_dir: str) -> tuple[int, int, float]:
    """Count holdout hits for the recommender, the popularity baseline, and five random services (expected value)."""

    def get_recommendations():
        return recommendations.recommend_services(
            Sheets.exported(spark, input_dir).delivered_before(TODAY)
        ).toPandas()

    personalized = get_recommendations()
    monkeypatch.setattr(
        recommendations._PreferenceModel, "strengths", lambda *_: (10**15, 10**15)
    )
    bookings = query_duckdb(connect_duckdb(input_dir), BOOKED_SERVICES_SQL).to_pandas()
    holdout = bookings[
        (bookings.last_delivered >= TODAY)
        & bookings.id_beneficiary.isin(personalized.id_beneficiary)
    ]
    return (
        len(holdout.merge(personalized)),
        len(holdout.merge(get_recommendations())),
        len(holdout) * 5 / holdout.id_service.nunique(),
    )


def test_recommendations_match_or_beat_popularity_baseline_on_holdout(
    spark, exports, monkeypatch
):
    personalized_hits, popularity_hits, random_hits = count_holdout_hits(
        spark, monkeypatch, exports["sample"]
    )
    # The sample bookings have no individual or peer preference signal, so only require matching the baseline.
    assert personalized_hits >= popularity_hits > 5 * random_hits


def test_recommendations_capture_individual_and_peer_preferences(
    spark, tmp_path, monkeypatch
):
    # Each synthetic beneficiary books from the four services for their event type, plus one personal favourite.
    rng = random.Random(0)
    person_ids = [str(i) for i in range(200)]
    bookings = [
        {"id_event": person_id, "id_service": str(service_id), "drop_date": drop_date}
        for i, person_id in enumerate(person_ids)
        for drop_date in (EARLY_DROP_DATE, EARLY_DROP_DATE, TODAY)
        for service_id in (4 * (i % 10) + rng.randrange(4), 100 + i)
    ]
    input_dir = write_exports(
        tmp_path,
        stg_beneficiary=[{"id_beneficiary": person_id} for person_id in person_ids],
        stg_event=[
            {"id_event": person_id, "id_beneficiary": person_id, "type": person_id[-1]}
            for person_id in person_ids
        ],
        stg_service=[{"id_service": str(i)} for i in range(300)],
        stg_reservation=[
            {"id_reservation": str(i), **row} for i, row in enumerate(bookings)
        ],
    )
    personalized_hits, popularity_hits, _ = count_holdout_hits(
        spark, monkeypatch, input_dir
    )
    assert personalized_hits == 400 and popularity_hits < 50


def test_recommendations_avoid_beneficiary_join_and_have_no_duplicates(
    large_table_spark, tmp_path
):
    service_ids = ["1", "1", "1", "2", "2", "3"]
    input_dir = write_exports(
        tmp_path,
        stg_beneficiary=[{"id_beneficiary": "1"}, {"id_beneficiary": "2"}],
        stg_event=[{"id_event": "1", "id_beneficiary": "1"}],
        stg_service=[{"id_service": service_id} for service_id in "123"],
        stg_reservation=[
            {"id_reservation": str(i), "id_event": "1", "id_service": service_id}
            for i, service_id in enumerate(service_ids)
        ],
    )
    recommendations_df = recommendations.recommend_services(
        Sheets.exported(large_table_spark, input_dir), count=2
    )
    assert (
        "Join [id_beneficiary"
        not in recommendations_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row[:3] for row in recommendations_df.collect()) == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 2),
    ]
