"""Generate a small source dataset with frequent data quality issues, ties and boundary values.

All IDs, card numbers, names and invalid timestamps are synthetic.
"""

import random
from datetime import date

from tests.support import days_ago, calendar, item, option, as_change_records

# U+FF5E sorts before U+1F354 by code point, but after it in UTF-16.
USERS = [
    None,
    "",
    " ",
    "kiosk",
    "KIOSK",
    "kiosk ",
    "～",
    "\U0001f354",
    *(f"u{number}" for number in range(150)),
]
RESTAURANTS = [None, "", "é", *(f"r{number}" for number in range(28))]
ZONES = [
    None,
    "",
    "unknown",
    "UTC",
    "America/Chicago",
    "America/Phoenix",
    "Asia/Kolkata",
]
NAMES = [
    None,
    "",
    "  ",
    "Soup",
    " soup ",
    "CRÈME",
    "crème",
    "Wrap",
    "Tea",
    "a | b",
    "\U0001f354",
    "～",
    "\ttab",
]
NOTES = [None, None, "", "   ", 'two\nlines, "quoted"', "辛い \U0001f336" * 50]
PRICES = [None, "0", "-4.10", "0.10", "0.20", "10", "10", "10", "19.99", "1095"]
OPTION_PRICES = [None, "0", "0.35", "1", "-1", "-2.50", "-5", "-10", "-40"]
QUANTITIES = [None, 0, -1, 1, 1, 1, 1, 2, 3]
AGES_IN_DAYS = [
    -3000,
    -3,
    -2,
    -1,
    0,
    1,
    7,
    27,
    28,
    29,
    30,
    31,
    58,
    59,
    60,
    61,
    62,
    88,
    89,
    90,
    91,
    180,
    181,
    9000,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "now",
    "0000-00-00 00:00:00",
    "2025-02-30T10:00:00Z",
    "03/29/2025 11:24",
    "11:24:50",
]
# Common database placeholders for a missing timestamp, plus a date in the Julian-Gregorian cutover gap.
SENTINEL_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10",
    "1753-01-01 00:00:00",
    "9999-12-31T23:59:59.9999999Z",
]
TIMESTAMP_FORMATS = [
    "{}",
    "{}T00:00:00Z",
    "{}T12:00:00.813Z",
    " {}T12:00:00.813Z ",
    "{} 23:59:59",
    "{} 23:59:59.9999999",
    "{}T21:30:00.5-05:00",
    "{}T01:00:00+05:30",
]


def generate_messy_tables(seed, num_orders=900):
    rng = random.Random(seed)

    def choose_weighted(probability, value, default):
        return value if rng.random() < probability else default

    def generate_creation_time():
        day = days_ago(
            choose_weighted(0.5, rng.choice(AGES_IN_DAYS), rng.randrange(420))
        )
        return choose_weighted(
            0.05,
            rng.choice(INVALID_TIMESTAMPS),
            rng.choice(TIMESTAMP_FORMATS).format(day),
        )

    def generate_order_header():
        return {
            "user": choose_weighted(
                0.33, "kiosk", choose_weighted(0.1, None, rng.choice(USERS))
            ),
            "restaurant": choose_weighted(0.33, "r0", rng.choice(RESTAURANTS)),
            "at": generate_creation_time(),
            "loyal": rng.choice([None, True, False, False, False]),
        }

    def generate_line_items(order_id):
        shared_header = generate_order_header()
        rows = [
            item(
                choose_weighted(0.02, None, order_id),
                choose_weighted(0.05, None, rng.choice(["", "a", "A", "b", "c"])),
                price=rng.choice(PRICES),
                quantity=rng.choice(QUANTITIES),
                loyalty_card=choose_weighted(
                    0.15, f"{rng.randrange(130):04}", rng.choice([None, ""])
                ),
                item_category=rng.choice([None, "Sides", "Bowls"]),
                item_name=rng.choice(NAMES),
                item_note=rng.choice(NOTES),
                **choose_weighted(0.1, generate_order_header(), shared_header),
            )
            for _ in range(rng.choice([1, 1, 2, 2, 3, 9]))
        ]
        return rows + choose_weighted(0.1, rows[:1], [])

    def generate_options(order_id):
        rows = [
            option(
                choose_weighted(0.02, None, order_id),
                rng.choice([None, "a", "a", "b", "c", "unknown"]),
                price=rng.choice(OPTION_PRICES),
                quantity=rng.choice(QUANTITIES),
                option_name=rng.choice(NAMES),
            )
            for _ in range(rng.choice([0, 0, 1, 2, 3]))
        ]
        return rows + choose_weighted(0.1, rows[:1], [])

    def generate_change_records(generate_rows):
        return [
            row
            for days_later in range(1, 9)
            for order_id in rng.sample(order_ids, 25) + rng.sample(order_ids[-50:], 15)
            for row in as_change_records(days_later, *generate_rows(order_id))
        ]

    def generate_changed_line_items(order_id):
        return choose_weighted(
            0.2,
            [item(order_id, None, price=None, quantity=None)],
            generate_line_items(order_id),
        )

    def generate_restaurant(restaurant_id):
        date_columns = ("opened_on", "closed_on", "paused_from", "paused_to")
        dates = {
            column: choose_weighted(0.5, days_ago(rng.choice(AGES_IN_DAYS)), None)
            for column in date_columns
        }
        return {"restaurant_id": restaurant_id, "time_zone": rng.choice(ZONES), **dates}

    order_ids = [
        sign * (5_000_000_000 + 9_001 * number)
        for number in range(num_orders // 2)
        for sign in (1, -1)
    ]
    holidays = {
        days_ago(days): f"Feast {days % 3}"
        for days in (-7, 0, 7, 14, 21, 28, 35, 60, 399, 400)
    }
    date_rows = [
        row
        for row in calendar(days_ago(400), date(2026, 4, 30), holidays)
        if row["date_key"] != days_ago(88)
    ]
    for date_row in rng.sample(date_rows, 20):
        date_row[rng.choice(["is_holiday", "holiday_name"])] = None
    extreme_items = [
        item(1, price="99999999.99", quantity=99),
        item(2**63 - 1, quantity=2**31 - 1),
        item(-(2**63)),
    ]
    sentinel_items = [
        item(2 + number, user="u1", at=timestamp)
        for number, timestamp in enumerate(SENTINEL_TIMESTAMPS)
    ]
    return {
        "order_items": [
            row for order_id in order_ids[:-30] for row in generate_line_items(order_id)
        ]
        + extreme_items
        + sentinel_items,
        "order_item_options": [
            row for order_id in order_ids[:-15] for row in generate_options(order_id)
        ],
        "order_items_delta": generate_change_records(generate_changed_line_items)
        + as_change_records(2, *sentinel_items, sentinel_items[0])
        + as_change_records(0, item(9)),
        "order_item_options_delta": generate_change_records(generate_options),
        "date_dim": date_rows,
        "restaurants": [
            generate_restaurant(restaurant_id)
            for restaurant_id in [*RESTAURANTS[1:-3], "never opened"]
        ],
        "discount_campaigns": [
            {
                "user_id": user,
                "sent_on": days_ago(age),
                "held_out": rng.random() < holdout_rate,
            }
            for age, size, holdout_rate in [
                (27, 50, 0.5),
                (28, 200, 0.4),
                (89, 200, 0.4),
                (120, 9, 0),
                (150, 1, 1),
            ]
            for user in rng.choices([*USERS[1:], "stranger"], k=size)
        ],
    }
