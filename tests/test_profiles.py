"""Tests comparing approximate data profiles with exact statistics."""

import numpy as np
import pandas as pd
import pytest

from fetemart.plans.quality import profiles, sql

pytestmark = pytest.mark.parametrize("folder", ["sample", "awkward", "large"])


def test_approximate_quartiles_are_within_rank_error_bound(result, expected, folder):
    prices_by_provider = (
        expected(sql.PROVIDER_PRICES_SQL, folder).set_index("id_provider").prices
    )
    rows = result(profiles.provider_price_quartiles_approx, folder).to_pylist()
    assert len(rows) == len(prices_by_provider)
    for row in rows:
        prices = prices_by_provider[row["id_provider"]]
        assert (row["priced"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = np.flatnonzero(prices == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(prices)).min() <= 0.01 * len(prices) + 1
            )


def test_approximate_reach_is_close_to_exact_counts(result, expected, folder):
    exact = expected(sql.MONTHLY_REACH_SQL, folder).set_index("month").sort_index()
    estimated = (
        result(profiles.monthly_reach_approx, folder)
        .to_pandas()
        .set_index("month")
        .sort_index()
    )
    pd.testing.assert_series_equal(estimated.reservations, exact.reservations)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)
