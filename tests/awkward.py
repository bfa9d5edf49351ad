"""Small test tables made up mostly of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

CATEGORIES = [("tea & 'coffee'", 1), ("bread", 2), ("a/b=c%d", 3), ("never landed", 4)]

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "green tea 1.5l",
    "  GREEN\tTea \r\n1.5L",
    "rye bread",
    "rye bread, sliced",
    'say "cheese", \\"please\\',
    "two\nlines\r\nand\ra return",
    "#1 \N{CHEESE WEDGE} \N{LATIN CAPITAL LETTER E WITH ACUTE}",
    "#1 \N{CHEESE WEDGE} \N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{ARABIC LETTER KAF}\N{ARABIC LETTER YEH}\N{ZERO WIDTH NON-JOINER}x",
    "\N{ARABIC LETTER KEHEH}\N{ARABIC LETTER FARSI YEH} x",
    "long " * 3000,
]

# The last two sort differently by code point than by UTF-16 code unit.
PRODUCT_IDS = [
    "",
    " 1",
    "1",
    "01",
    "100",
    "58",
    "A",
    "a",
    "7",
    "8",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
PRICES = ["0", "-5", "0.01", "10", "10", "12.5", "12.51", "99999999.99"]
RAW_PRICES = [
    10,
    10,
    12.5,
    "12.51",
    7.5,
    " 12 ",
    "1e3",
    "1.005",
    ".5",
    -3,
    0,
    None,
    "n/a",
    "",
    "1,200",
    "12\n",
    "1e30",
]

POSITIONS = [
    (35.7, 51.4),
    (35.7, 51.4),
    (35.7, 51.4),
    (35.7, 51.4),
    (35.7, 51.4),
    (35.704, 51.4),
    (35.7081, 51.4),
    (35.7135, 51.4),
    (10.0, 179.999),
    (10.0, -179.998),
    (90.0, 10.0),
    (89.998, -170.0),
    (0.0, 3.0),
    (0.0, 0.0),
    (None, 51.4),
    (float("nan"), 51.4),
    (135.7, 51.4),
]
STORE_IDS = ["", "K", "k", *map(str, range(95, 95 + len(POSITIONS) - 3))]

# Timestamps near New York's DST gap, a week boundary, and the cutoff dates of the loads and models.
BASE_TIMESTAMPS = [
    datetime(2024, 2, 20, 9, 15),
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 14, 23, 30),
    datetime(2024, 3, 17, 23, 50),
    datetime(2024, 3, 25),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 10, 30, 60)
    for micros in (0, 0, 1, -1)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    crawls = [
        (crawl_id, crawl_id % 2, rng.choice(BASE_TIMESTAMPS), 35.0, 51.0, 5)
        for crawl_id in range(-1, 10)
    ]
    tickets, lines = _generate_sales(rng)
    return {
        "categories": CATEGORIES,
        "crawls": crawls,
        "landed_pages": _add_duplicates(rng, _generate_pages(rng)),
        "stores": [
            (
                store_id,
                NAMES[i % len(NAMES)],
                *POSITIONS[i],
                rng.choice(["kiosk", "kiosk ", "Kiosk", "", None]),
            )
            for i, store_id in enumerate(STORE_IDS)
        ],
        "products": [
            (
                product_id,
                name,
                rng.choice(PRICES),
                rng.choice(["bread", "bread", "tea & 'coffee'", "toys", None]),
            )
            for product_id, name in zip(
                [*PRODUCT_IDS, "unsold 1", "unsold 2", "unsold 3"], NAMES, strict=True
            )
        ],
        "tickets": _add_duplicates(rng, tickets),
        "ticket_lines": _add_duplicates(rng, lines),
        "line_edits": _add_duplicates(rng, _generate_edits(rng, lines)),
        "ticket_files": _files(),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _generate_pages(rng: random.Random) -> list[tuple]:
    def drop_random_fields(record):
        return {key: value for key, value in record.items() if rng.random() < 0.9}

    def make_product():
        product_id = rng.choice([*PRODUCT_IDS, 1, 58, "new", None])
        return drop_random_fields(
            {
                "id": product_id,
                "title": rng.choice(NAMES),
                "price": rng.choice(RAW_PRICES),
                "Price": [1],
            }
        )

    def make_store():
        location = {
            "lat": rng.choice([35.7, "35.70", -0.0, 0, "north", None]),
            "long": rng.choice([51.4, "", 51]),
        }
        attrs = {
            "id": rng.choice([*STORE_IDS, 95, "new", None]),
            "title": rng.choice(NAMES),
            "vendor_type": "kiosk",
        }
        return drop_random_fields(
            {
                "id": "outer",
                "data": drop_random_fields(
                    attrs | location | {"open": True, "courier": {"id": 3}}
                ),
            }
        )

    pages = []
    for crawl_id in range(11):
        for feed in ["stores", "tea & 'coffee'", "bread", "a/b=c%d", "Bread", ""]:
            empty_page_no = rng.choice([0, 1, 2, 3, 6])
            for page_no in range(rng.choice([-1, 0, 0]), empty_page_no + 2):
                items = [
                    make_store() if feed == "stores" else make_product()
                    for _ in range(0 if page_no == empty_page_no else 3)
                ]
                if rng.random() < 0.08:
                    items.insert(
                        rng.randint(0, 3),
                        rng.choice(
                            [None, 7, "{}", [], {"data": None}, {"data": []}, {}]
                        ),
                    )
                payload = (
                    {"data": {"finalResult": items}}
                    if feed == "stores"
                    else {"items": items}
                )
                status = 200
                body = json.dumps(
                    payload,
                    ensure_ascii=rng.random() < 0.5,
                    indent=rng.choice([None, 1]),
                )
                if rng.random() < 0.08:
                    body = rng.choice(
                        [
                            None,
                            "",
                            "<html>",
                            body[:-1],
                            body + "]x",
                            "null",
                            "[]",
                            '{"items": {"id": 1}}',
                        ]
                    )
                elif rng.random() < 0.05:
                    status = rng.choice([None, 429, 500])
                if rng.random() < 0.97:
                    pages.append(
                        (crawl_id, feed, page_no, status, body, _random_timestamp(rng))
                    )
    return [
        *pages,
        (
            1,
            "bread",
            2**31 - 1,
            200,
            '{"items": [{"id": 1, "price": 99}]}',
            BASE_TIMESTAMPS[0],
        ),
    ]


def _generate_sales(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    tickets, lines = [], []
    for ticket_id in [-(2**63), *range(-5, 300), 2**63 - 1]:
        sold_at = _random_timestamp(rng)
        loaded_at = rng.choice(
            [
                sold_at + rng.choice(TIME_OFFSETS),
                sold_at + rng.choice(TIME_OFFSETS),
                _random_timestamp(rng),
            ]
        )
        use_hot_keys = rng.random() < 0.35
        customer_id = 7 if use_hot_keys else rng.choice([None, *range(-2, 25)])
        store_id = "K" if use_hot_keys else rng.choice([*STORE_IDS, "unknown", None])
        if rng.random() < 0.95:
            tickets.append(
                (
                    ticket_id,
                    customer_id,
                    store_id,
                    sold_at if rng.random() < 0.95 else None,
                    loaded_at,
                )
            )
        if use_hot_keys:
            basket = rng.choices(
                [("1", 1), (None, 1), ("1", None)], k=rng.randint(1, 2)
            )
        else:
            product_ids = rng.choices(
                [*PRODUCT_IDS, "unknown", None], k=rng.choice([0, 1, 3, 6, 14])
            )
            basket = [
                (product_id, rng.choice([1, 1, 2, 3, 0, -1, 900, None]))
                for product_id in product_ids
            ]
        line_numbers = rng.sample(
            [*range(1, len(basket) + 2), -1, 0, 2**31 - 1], len(basket)
        )
        for line_no, (product_id, quantity) in zip(line_numbers, basket):
            line_loaded_at = rng.choice(
                [
                    loaded_at + rng.choice(TIME_OFFSETS),
                    loaded_at - rng.choice(TIME_OFFSETS),
                    _random_timestamp(rng),
                ]
            )
            lines.append(
                (
                    ticket_id,
                    line_no,
                    product_id,
                    quantity,
                    rng.choice([*PRICES, None]),
                    line_loaded_at,
                )
            )
    return tickets, lines


def _generate_edits(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    line_keys = [line[:2] for line in lines[:25]] + [
        (4, 50),
        (1000, 1),
        (1000, 2),
        (1001, 1),
    ]
    edits = []
    for edit_id in range(90):
        op = rng.choice(["upsert", "upsert", "delete", "UPSERT", ""])
        new_values = (
            (rng.choice(PRODUCT_IDS), rng.choice([2, None]), rng.choice(PRICES))
            if op == "upsert"
            else (None,) * 3
        )
        edits.append(
            (
                edit_id,
                *rng.choice(line_keys),
                op,
                *new_values,
                rng.choice(BASE_TIMESTAMPS),
            )
        )
    return edits


def _files() -> list[tuple]:
    header = (
        "ticketId,customerId,storeId,storeName,lat,lon,datetime,numProducts,total_paid"
    )
    records = [
        "1,guest,K,Bad first,1,2,2024-01-01 00:00:00,1,1",
        '1,7,K,"a ""b"", c\r\n\r\nd\\",35.7,-51,2024-03-10 02:30:00,2,10.5',
        "1,8,K,Second copy,1,2,2024-01-01 00:00:00,1,1",
        "",
        '"2",,"", NULL ,,,,,',
        header,
        "3,7,K,Too few",
        "4,7,K,Too many,1,2,2024-01-01 00:00:00,1,1,",
        ",7,K,No id,1,2,2024-01-01 00:00:00,1,1",
        "5,7,K,No such day,1,2,2023-02-29 00:00:00,1,1",
        "6,7,K,Short time,1,2,2024-1-1 0:00:00,1,1",
        "7,7,K,Not a number,NaN,2,2024-01-01 00:00:00,1,1",
        "8,7,K,Persian digit,1,2,2024-01-01 00:00:00,1,\N{EXTENDED ARABIC-INDIC DIGIT ONE}",
        "9,7,K,Fraction,1,2,2024-01-01 00:00:00,1.0,1",
        "10, 7,K,Padded,1,2,2024-01-01 00:00:00,1,1",
        "99999999999999999999,7,K,Too large,1,2,2024-01-01 00:00:00,1,1",
        '11,7,K,"' + 'x,""\n' * 20_000 + '",1,2,2024-01-01 00:00:00,1,-0.25',
    ]
    return [
        ("unix.csv", BASE_TIMESTAMPS[0], "\n".join([header, *records])),
        (
            "windows.csv",
            BASE_TIMESTAMPS[1],
            "\N{BYTE ORDER MARK}" + "\r\n".join(["", header, *records, ""]),
        ),
        ("header only.csv", BASE_TIMESTAMPS[1], header + "\n"),
        ("empty.csv", BASE_TIMESTAMPS[1], ""),
    ]
