"""A small edge-case shop dataset. Low ID cardinality causes duplicates, conflicts, ties and orphans.

All names, addresses and malformed lines are synthetic test data.
"""

import math
import random
from collections.abc import Sequence
from datetime import datetime

from tillworks.sources.schemas import FEEDS, Feed

ORDER_IDS = [f"O{i}" for i in range(70)] + ["o1", "O1 ", "", None, None]
CUSTOMER_IDS = [f"C{i}" for i in range(24)] + ["c1", ' "C, 2" ', "Ç\n3", "", None]
PRODUCT_IDS = [f"P{i}" for i in range(7)] + ["p1", "￮", "\U0001f6d2", "", None]
# The dataset is too small to have hot keys. Tests mark these as hot to cover both the skewed and regular paths.
HOT_KEYS = [f"{prefix}{i}" for prefix in "OICR" for i in range(0, 90, 3)]
DATES = [
    *(f"2024-03-{day:02}" for day in (3, 4, 9, 10, 11, 12, 31)),
    *(
        "03/03/2024",
        "10/03/2024",
        "01/04/2024",
        "2024-04-07",
        "29/02/2024",
        "2024-10-28",
    ),
    *(
        "2024-11-04",
        "2025-12-31",
        "2026-01-01",
        "2026-04-01",
        "2026-06-30",
        "2026-07-01",
    ),
    *("1970-01-01", "31/12/2099", "0001-01-01", "1582-10-10", "9999-12-31"),
    *(
        "2024-3-4",
        "2023-02-29",
        "03/13/2024",
        " 2024-03-04",
        "2024-03-04\n",
        "2024-03-04 09:30:00",
    ),
    *("0000-01-01", "２０２４-03-04", "", None),
]
AMOUNTS = [10.0, 10.0, 25.5, 99.99, 100.0, 0.01, 0.0, -0.0, -10.0, 1e7, None]
DISCOUNTS = [0.0, 0.0, 10.0, 50.0, 100.0, 120.0, -5.0, None]
COUNTRIES = ["Ardenia", "Ardenia", "ARDENIA", "Île, Basse", "", None]
TIERS = ["basic", "Basic", "ÉLITE", "élite", "plus ", "", None]
CATEGORIES = [
    "toys",
    "toys",
    "TOYS",
    "bed, bath",
    'the "best"',
    "back\\slash\\",
    "",
    None,
]
EMAILS = [f"user{i}@mail.test" for i in range(150)]
EMAILS += [
    "USER1@MAIL.TEST",
    " user2@mail.test ",
    "\tuser3@mail.test",
    "none",
    "",
    None,
] * 10
TIMESTAMPS = [
    datetime(2024, 3, day, hour, 30) for day in (3, 10, 11) for hour in (0, 2, 23)
]
FIELD_TEXTS = ["plain", "ÉLITE", '"a, b"', '"say ""hi"""', '""""', " pad ", "\\", ""]
NUMBER_TEXTS = ["1", "2", " 3 ", "+4", "-5", "007", '"6"', "", '""'] * 4 + [
    *(
        "1.5",
        ".5",
        "5.",
        "1e3",
        "-2E-2",
        "2147483648",
        "-2147483648",
        "1.5d",
        "NaN",
        "Infinity",
    ),
    *("0x10", "1_000", '"1,5"', " ", "\t1", "-", ".", "1e", "two", "٣"),
]


def generate_edge_case_tables(
    seed: int, *, with_nan: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for all raw tables. NaN is opt-in because it propagates through sums."""
    rng = random.Random(seed)
    amounts = AMOUNTS * 4 + ([math.nan, math.inf, -math.inf] if with_nan else [])

    def generate_rows(
        count: int, *pools: Sequence, numbered: bool = False
    ) -> list[tuple]:
        rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
        if numbered:
            rows = [(i, *row) for i, row in enumerate(rows)]
        rows += rng.choices(rows, k=count // 4)
        rng.shuffle(rows)
        return rows

    def generate_ids(prefix: str, count: int) -> list[str | None]:
        return [f"{prefix}{i}" for i in range(count)] + ["", None] * (count // 30)

    order_pools = (CUSTOMER_IDS, DATES, ["sent", "void", None], amounts, DISCOUNTS)
    customer_pools = (DATES, COUNTRIES, TIERS, EMAILS)
    customer_update_pools = (DATES, ["Ardenia", None], TIERS[:2] + [None], EMAILS)
    item_pools = (PRODUCT_IDS, [1, 1, 2, 3, 0, -1, None], amounts, CATEGORIES)
    orders = generate_rows(130, ORDER_IDS[8:], *order_pools)
    orders += [
        ("O9", "C9", order_date, "sent", 10.0, 0.0)
        for order_date in ("2024-03-03", "03/03/2024")
    ]
    orders += [("O10", "C9", None, None, zero, None) for zero in (0.0, -0.0)] + [
        (None,) * 6
    ] * 2
    order_updates = [
        (*row[:4], *(None,) * 5) if row[2] else row
        for row in generate_rows(
            70, TIMESTAMPS, [False, False, True], ORDER_IDS, *order_pools, numbered=True
        )
    ]
    return {
        "shop_orders": orders,
        "shop_order_items": generate_rows(
            400, generate_ids("I", 600), ORDER_IDS[:60] + ["", None], *item_pools
        ),
        "shop_customers": generate_rows(45, CUSTOMER_IDS[3:], *customer_pools),
        "shop_returns": generate_rows(
            80,
            generate_ids("R", 90),
            ORDER_IDS,
            DATES,
            ["torn", "a\r\nb", None],
            amounts,
        ),
        "order_updates": order_updates,
        "customer_updates": generate_rows(
            70, TIMESTAMPS, CUSTOMER_IDS, *customer_update_pools, numbered=True
        ),
        "csv_lines": _generate_csv_lines(rng),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def generate_field(feed: Feed, column: str) -> str:
        if column in feed.number_types:
            return rng.choice(NUMBER_TEXTS)
        if column.endswith("_id"):
            return rng.choice(["A", "B", '"B"', "C", "D", "E", " A", "", '""'])
        if column.endswith("_date"):
            return rng.choice(
                ["2024-03-04", "04/03/2024", '"2025-01-31"', "2024-3-4", ""]
            )
        return rng.choice(FIELD_TEXTS)

    rows = []
    for feed in FEEDS:
        headers = [
            feed.header,
            feed.header.upper(),
            feed.header + " ",
            FEEDS[0].header,
            "",
            None,
        ]
        for file_index, header in enumerate(headers):
            lines = [header, "", "   ", "\t", feed.header]
            for _ in range(60 if file_index < 2 else 3):
                line = ",".join(generate_field(feed, column) for column in feed.columns)
                malformed_lines = [line + ",", line.rpartition(",")[0]]
                malformed_lines += [prefix + line for prefix in ('"', 'x"', '""x')]
                lines.append(rng.choice([line] * 20 + malformed_lines))
            rows += [
                (f"{feed.name}_{file_index}.csv", line_no, feed.name, line)
                for line_no, line in enumerate(lines, start=1)
                if line is not None
            ]
        rows.append((f"{feed.name}_empty.csv", 1, feed.name, feed.header))
    return [*rows, ("stock.csv", 1, "stock", "sku"), ("stock.csv", 2, "stock", "S1")]
