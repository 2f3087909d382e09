import pytest

from fetemart.plans.warehouse import facts
from fetemart.sources.store import Store


@pytest.mark.parametrize(
    ("fact", "order"), [(facts.KEYS, [1, 2, 3]), (facts.SEASON, [2, 1, 3])]
)
def test_fact_is_sorted_by_date_then_reservation_for_write(spark, fact, order):
    df = spark.createDataFrame(
        [(3, 20240102), (1, 20240102), (2, 20240101)],
        "reservation_sk bigint, date_id int",
    )
    assert [
        row.reservation_sk
        for row in facts.sort_for_write(fact, df.coalesce(1)).collect()
    ] == order


def test_sequential_keys_compress_to_less_than_one_bit_each(spark, tmp_path):
    keys = range(3_000_000_000, 3_000_100_000)
    stored_df = (
        Store(spark, str(tmp_path))
        .table("keys")
        .replace(spark.range(keys.start, keys.stop, numPartitions=1))
    )
    assert 8 * sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < len(
        keys
    )
    assert stored_df.toArrow()["id"].to_pylist() == list(keys)
