from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, lit

from fetemart.functions import parsing
from fetemart.functions.arithmetic import equal_width_bin, percentage
from fetemart.functions.dates import date_key, date_from_key
from fetemart.functions.text import is_blank

# The malformed values are synthetic test data.
CASES = {
    parsing.parse_id: {
        "3000000001": 3000000001,
        "\x00 007\n": 7,
        "7\t": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["", "1" * 19, "+1", "-1", "1.0", "1 2", "1\x7f", "1\xa0", "1L", "٣", None]
        ),
    },
    parsing.parse_count: {
        "-5": -5,
        " 999999999 ": 999999999,
        **dict.fromkeys(["1000000000", "-", "5.0"]),
    },
    parsing.parse_number: {
        "-1.5": Decimal("-1.50"),
        "\x019999999999.99\r": Decimal("9999999999.99"),
        **dict.fromkeys(["1.005", ".5", "5.", "1e2", "1,250.00", "NaN"]),
    },
    parsing.parse_iso_date: {
        " 2024-02-29\x00": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-1", "2024-02-01T00", "0000-01-01"]),
    },
    parsing.parse_month: {
        "2024-02 ": date(2024, 2, 1),
        **dict.fromkeys(["2024-13", "2024", "2024-02-01"]),
    },
    parsing.parse_stamp: {
        "Sat Jan 06 00:00:00 WAT 2024": datetime(2024, 1, 6),
        " xyz Mar 31 02:30:59 cest 2024\n": datetime(2024, 3, 31, 2, 30, 59),
        "Sun Oct 10 00:00:00 Z 1582": datetime(1582, 10, 10),
        "Fri Feb 30 00:00:00 WAT 2024": None,
        "Sat JAN 06 00:00:00 WAT 2024": None,
        "Sat Jam 06 00:00:00 WAT 2024": None,
        "Sat Jan 06 24:00:00 WAT 2024": None,
        "Sat Jan 06 00:00:60 WAT 2024": None,
        "Sat Jan  6 00:00:00 WAT 2024": None,
        "Sat Jan 06 00:00:00 +01 2024": None,
    },
    is_blank: {
        None: True,
        "": True,
        "\x00\t ": True,
        "\xa0": False,
        "\x7f": False,
        " a ": False,
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
@pytest.mark.parametrize("session", ["spark", "large_table_spark"])
def test_parsers_handle_valid_and_malformed_values(request, session, parse):
    df = request.getfixturevalue(session).createDataFrame(
        [(value,) for value in CASES[parse]], "cell string"
    )
    assert dict(df.select("cell", parse("cell")).collect()) == CASES[parse]


def test_strict_parser_raises_on_malformed_values_but_allows_blanks(spark):
    df = spark.createDataFrame(
        [("7",), (" ",), (None,), ("12x",)], "cell string"
    ).coalesce(1)
    parsed_col = parsing.make_strict(parsing.parse_count)("cell")
    assert [row[0] for row in df.limit(3).select(parsed_col).collect()] == [
        7,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="unreadable cell: 12x"):
        df.select(parsed_col).collect()


def test_timestamps_and_date_keys_round_trip(spark):
    dates_df = spark.range(2000).select(
        date_add(lit(date(2021, 12, 1)), col("id").cast("int")).alias("day")
    )
    round_trip_df = dates_df.withColumn(
        "stamp", parsing.format_sheet_timestamp("day")
    ).select("day", parsing.parse_any_date("stamp"), date_from_key(date_key("day")))
    assert all(
        day == from_timestamp == from_key
        for day, from_timestamp, from_key in round_trip_df.collect()
    )


def test_percentages_round_half_up_and_bins_include_lower_bound(spark):
    percentages = [
        percentage(lit(part), lit(total))
        for part, total in ((1, 800), (10**17, 3 * 10**17), (0, 0))
    ]
    assert tuple(spark.range(1).select(percentages).first()) == (
        Decimal("0.13"),
        Decimal("33.33"),
        None,
    )
    bins = [
        equal_width_bin(lit(value), lit(0.0), lit(upper), 10)
        for value, upper in ((0, 5), (1, 5), (5, 5), (0, 0))
    ]
    assert tuple(spark.range(1).select(bins).first()) == (0, 2, 9, 5)
