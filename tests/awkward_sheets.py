"""Small sheets of dirty, edge-case test data. All of it, including the corrupted text, is synthetic.

Row numbers span the whole BIGINT range and are unrelated to delivery dates. Each foreign key is skewed,
with a third of its rows on one hot key, and appended sheets contain duplicate rows.
"""

import random
from datetime import date, timedelta

from fetemart.sources.schemas import EXPORTED_SHEETS, MARKET_DEMAND
from tests.support import stamp

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\xa0",
    'a|b,"c"',
    '""',
    "back\\",
    "two\r\nlines\n",
    " pad ",
    "Élan 🎉",
    "\uffff",
    "ALL",
]
EDGE_CASE_IDS = [
    None,
    "",
    "#REF!",
    "+1",
    "-1",
    "1.0",
    "1\x7f",
    "٣",
    " 2\x00",
    "003",
    "9" * 18,
    "0" * 18 + "1",
]
EDGE_CASE_NUMBERS = [
    None,
    " ",
    "12x",
    "1,250.00",
    "1e2",
    ".5",
    "5.",
    "1.005",
    "-3",
    "0",
    " 4\n",
    "12345678901",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "postponed",
    "2023-02-03",
    "Thu Feb 30 00:00:00 WAT 2023",
    "Thu feb 02 00:00:00 WAT 2023",
    "Thu Feb 02 24:00:00 WAT 2023",
    "Thu Feb 2 00:00:00 WAT 2023",
    "\tXxx Mar 26 02:30:00 cest 2023 ",
    "Fri Dec 31 23:59:59 WAT 2021",
    "Fri Jan 01 00:00:00 WAT 2027",
]
FIRST_DAY, DAYS = date(2022, 1, 1), 520


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every export, keyed by table name."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, edge_cases: list) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.08 else str(value)

    def random_text(*choices: str) -> str | None:
        return maybe_corrupt(rng.choice(choices), EDGE_CASE_TEXTS)

    def random_id(max_id: int) -> str | None:
        return maybe_corrupt(rng.randint(1, max_id), EDGE_CASE_IDS)

    def random_fk(max_id: int) -> str | None:
        return "1" if rng.random() < 1 / 3 else random_id(max_id + 1)

    def random_number(low: int, high: int, decimals: int = 0) -> str | None:
        return maybe_corrupt(
            f"{rng.uniform(low, high):.{decimals}f}", EDGE_CASE_NUMBERS
        )

    def random_date() -> date:
        return FIRST_DAY + timedelta(rng.randrange(DAYS))

    def random_timestamp() -> str | None:
        return maybe_corrupt(stamp(random_date()), EDGE_CASE_TIMESTAMPS)

    def random_email() -> str | None:
        return maybe_corrupt(
            f"{rng.choice('uUéÉ')}{rng.randrange(20)}@mail.example", EDGE_CASE_TEXTS
        )

    def make_service_row() -> list:
        service_type = rng.choice(["cake", "band", "tent"])
        description = random_text(
            f"fine {service_type}", f"{service_type.upper()} for hire"
        )
        return [
            random_id(40),
            random_number(50, 900, 2),
            description,
            random_fk(8),
            random_text("S1", "S2", "S3", "s3", "S4"),
            random_text(service_type),
        ]

    def make_competitor_row() -> list:
        def random_score() -> str | None:
            return rng.choice([random_number(1, 5, 1)] * 4 + [None])

        def random_feature() -> str | None:
            return random_text("Chat", " chat", "Maps", "Seating")

        price = rng.choice([random_number(5, 200), random_number(5, 200), "on request"])
        key = maybe_corrupt(f"{rng.choice('kK')}{rng.randrange(90)}", EDGE_CASE_TEXTS)
        listing = [
            random_id(99),
            key,
            random_text("Rival"),
            random_score(),
            random_feature(),
            random_text("An app"),
            random_score(),
            price,
            random_score(),
        ]
        return [
            *listing,
            random_score(),
            random_feature(),
            random_score(),
            random_feature(),
            random_score(),
        ]

    statuses = (
        "confirmed",
        "confirmed",
        "confirmed",
        "pending",
        "cancelled",
        "CANCELLED",
        " cancelled",
    )
    row_factories = {
        "stg_reservation": (
            4000,
            lambda: [
                random_fk(3000),
                random_fk(40),
                random_fk(300),
                random_timestamp(),
                random_text(*statuses),
                random_number(9, 999, 2),
            ],
        ),
        "stg_event": (
            700,
            lambda: [
                random_id(300),
                random_text("Gala"),
                random_timestamp(),
                random_number(9, 5000),
                random_text("Ball", "BALL", "nan"),
                random_fk(50),
            ],
        ),
        "stg_service": (150, make_service_row),
        "stg_provider": (
            40,
            lambda: [
                random_id(8),
                random_text("Firm"),
                random_text("Music"),
                random_email(),
                random_text("555"),
                random_text("Aby", "Bex"),
            ],
        ),
        "stg_beneficiary": (
            200,
            lambda: [
                random_id(50),
                random_text("Ann"),
                random_text("Lee"),
                random_email(),
                random_text("555"),
            ],
        ),
        "stg_evaluation": (
            5000,
            lambda: [
                random_fk(4000),
                random_fk(3000),
                random_number(0, 6),
                random_text("Fine"),
            ],
        ),
        "stg_complaint": (
            200,
            lambda: [
                random_id(150),
                random_text("Late"),
                random_text("open"),
                random_fk(50),
                random_fk(8),
                random_text("x" * 101, "Bill"),
            ],
        ),
        "stg_review": (
            200,
            lambda: [
                random_text("ann"),
                random_text('"Good"', "Good", "Poor app"),
                random_number(1, 5),
                random_text("Short", "Long " * 9, ""),
                random_id(150),
            ],
        ),
        "stg_competitor": (300, make_competitor_row),
        "stg_visitors": (
            1500,
            lambda: [
                random_id(999),
                random_timestamp(),
                random_number(100, 900),
                random_number(0, 40),
            ],
        ),
        "stg_marketing_spend": (
            50,
            lambda: [
                random_id(99),
                maybe_corrupt(
                    f"{random_date():%Y-%m}", ["2022-13", " 2022-02 ", "2022-3"]
                ),
                random_number(1, 9999, 2),
                random_number(0, 99),
            ],
        ),
    }

    def add_delivery_metadata(rows: list[dict]) -> list[dict]:
        return [
            {
                "row_no": rng.randrange(-(2**63), 2**63),
                "drop_date": date(rng.randint(2023, 2025), 1, 1),
                **row,
            }
            for row in rows
        ]

    tables = {}
    for sheet in EXPORTED_SHEETS:
        row_count, make_row = row_factories[sheet.name]
        rows = add_delivery_metadata(
            [
                dict(zip(sheet.columns, make_row(), strict=True))
                for _ in range(row_count)
            ]
        )
        tables[sheet.name] = (
            rows + rng.choices(rows, k=row_count // 5) if sheet.appended else rows
        )

    workbook = {
        "category": [
            ["C1", "Food"],
            ["c1", "FOOD"],
            ["C2", "Food"],
            ["C3"],
            [None, "Other"],
            [],
            None,
            ["C4", " ", "x"],
        ],
        "subcategory": [
            ["S1", "Cakes", "C1"],
            ["s1", "cakes"],
            ["S2"],
            ["S3", "Tents", "C9"],
        ],
        "category_service": [
            ["C1", "S1"],
            ["c1", "S1"],
            ["C2", "S2"],
            ["C3", "S3"],
            ["C4", "s3"],
            [None, "S4"],
            ["C2"],
        ],
        "location": [
            [random_text("01", "1", "02"), "Hall", random_text("Aby", " bex")]
            for _ in range(12)
        ],
        "season_2022": [
            [
                random_id(900),
                maybe_corrupt(random_date(), ["2022-02-30", "2021-12-31"]),
                "Winter",
            ]
            for _ in range(900)
        ],
        "seasons": [["ignored"]],
    }
    tables["stg_workbook"] = add_delivery_metadata(
        [
            {"sheet": tab, "cells": cells}
            for tab, rows in workbook.items()
            for cells in rows
        ]
    )

    def make_market_demand_row() -> dict:
        scraped_at = maybe_corrupt(
            f"2023-01-0{rng.randint(1, 3)} 06:30:15",
            ["2023-01-09", " 2023-01-04 01:00:00", None],
        )
        measured_on = maybe_corrupt(
            FIRST_DAY + timedelta(20 * rng.randrange(12)), ["2022-02-30", "2021-12-31"]
        )
        cells = [
            random_text("Ball", " ball", "Fair"),
            random_text("Aland", "ALAND", "Bray"),
            measured_on,
            random_number(0, 100),
        ]
        return dict(
            zip(MARKET_DEMAND.columns, [*cells, random_text("a", "b"), scraped_at])
        )

    demand_rows = add_delivery_metadata([make_market_demand_row() for _ in range(400)])
    tables[MARKET_DEMAND.name] = demand_rows + demand_rows[:80]
    tables["stg_event_venue"] = add_delivery_metadata(
        [
            {
                "id_event": random_fk(300),
                "postal_code": random_text("01", "2", " 02", "77"),
            }
            for _ in range(500)
        ]
    )
    return tables
