"""Generators for small shop datasets that cover edge cases.

Values are drawn from small pools and timestamps from a coarse grid, so ties, nulls, empty strings,
boundary values and hot keys are frequent. All data is synthetic, including the IP addresses,
e-mails and malformed JSON and CSV.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import at

USERS = ["u0"] * 6 + [f"u{number}" for number in range(1, 12)] + ["g1", "v1", "U1", "ü"]
PRODUCTS = ["p0"] * 4 + [f"p{number}" for number in range(1, 13)] + ["P1", "", None]
ACTIONS = (
    ["view"] * 6
    + ["add_cart"] * 3
    + ["purchase"] * 3
    + ["Purchase", "search", "", None]
)
LABELS = ["skin", "skin", "hair", "Skin", " skin", "", None]
TEXTS = [
    "plain",
    ' "quoted", ',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "# 中文 😀",
    "",
    None,
]
AGENTS = ["Browser/1.0"] * 30 + ["a GoogleBot/2", "YETI", "ads", "", None]
ADDRESSES = ["9.9.9.9"] * 8 + [
    "127.0.0.1",
    "10.0.0.0/8",
    "010.1.2.3",
    "172.32.0.0",
    "::1",
    None,
]
CHANNELS = ["search", "mail", "Search", "start", "", None]
EDGE_CASE_DAYS = [
    "2024/03/05",
    "20240305",
    "2024-02-30",
    "2024-3-5",
    "2024-03-05 ",
    "2023-12-31",
    "",
]
PRICES = [10.0, 10.0, 8.0, 5.0, 19.99, 2.675, 1.005, 0.0, -3.5, None]
PRICE_TEXTS = [
    "$10.00",
    "$1,234.56",
    "$4500",
    "now US$3.5!",
    "$0.00",
    "$12,345.67",
    "N/A",
    7,
    None,
]
QUANTITY_TEXTS = [1, 2, "3", -1, 2.5, "2.0", "two", "99999999999999999999", None]
EXTRA_DETAIL_FIELDS = [
    {},
    {},
    {"Main": "x", "ip": "1"},
    {"size": {"ml": 50, "box": {"gift": True, "none": {}}}, "size.ml": "50"},
    {
        "tags": ["a", None, 1.5, {"z": 1, "a": [2]}],
        "note": '{"not": "nested"}',
        "empty": [],
    },
]
MALFORMED_JSON = [
    None,
    "",
    "{}",
    " { } ",
    "[1]",
    '"text"',
    "null",
    '{"product_id": "p1"',
    "{} {}",
]
EVENT_GAP_SECONDS = [0, 0, 1, 5, 60, 1800, 1800, 1801, 3600, 86_400]


def _generate_activity(
    rng: random.Random, first_day: str, num_days: int, num_sessions: int
) -> list[dict]:
    """Generate session events, some of which also get a later, updated version."""
    rows = []
    for number in range(num_sessions):
        event_time = at(f"{first_day} 00:00") + timedelta(
            hours=6 * rng.randrange(4 * num_days)
        )
        session = {
            "user_id": rng.choice(USERS),
            "short_term": "s0" if number % 4 == 0 else f"s{number}",
            "long_term": (
                f"v{rng.randrange(3)}" if number % 2 else f"v{rng.randrange(60)}"
            ),
            "ip": rng.choice(ADDRESSES),
        }
        is_burst = number % 15 == 1
        for _ in range(14 if is_burst else rng.randint(1, 7)):
            event_time += timedelta(
                seconds=rng.choice([0, 6] if is_burst else EVENT_GAP_SECONDS)
            )
            row = session | {
                "doc_id": f"{len(rows):024x}",
                "access_day": (
                    rng.choice(EDGE_CASE_DAYS)
                    if rng.random() < 0.08
                    else f"{event_time:%F}"
                ),
                "action": rng.choice(ACTIONS),
                "device": rng.choice(["app", "app", *TEXTS]),
                "user_agent": rng.choice(AGENTS),
                "source": rng.choice(CHANNELS),
                "last_updated": event_time,
            }
            rows.append(row)
            if rng.random() < 0.15:
                updated_at = event_time + timedelta(
                    days=rng.randint(1, 9), microseconds=1
                )
                changes = {"user_id": rng.choice(USERS), "action": rng.choice(ACTIONS)}
                rows.append(
                    row
                    | changes
                    | {"access_day": f"{updated_at:%F}", "last_updated": updated_at}
                )
    return rows


def _add_duplicates_and_missing_values(
    rng: random.Random, rows: list[dict], gaps: float = 0.0
) -> list[dict]:
    """Set non-ID values to null or empty with probability `gaps`, add duplicates and shuffle."""

    def maybe_blank(value):
        blank = rng.choice([None, ""]) if isinstance(value, str) else None
        return blank if rng.random() < gaps else value

    versions = {}
    for row in rows:
        row = {name: maybe_blank(value) for name, value in row.items()} | {
            "doc_id": row["doc_id"]
        }
        versions[row["doc_id"], row["last_updated"]] = row
    rows = list(versions.values())
    rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _simulate_arrivals(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add a delivery ID and arrival time to each row. Most are on time; some are days late."""

    def sample_arrival_time(row: dict) -> datetime:
        return (row["last_updated"] or at("05-01 00:00")) + timedelta(
            rng.choice([0, 0, 0, 2, 9])
        )

    return [
        dict(row, delivery_id=n, arrived_at=sample_arrival_time(row))
        for n, row in enumerate(rows)
    ]


def _generate_product(rng: random.Random, prices: list, quantities: list) -> dict:
    return {
        "product_id": rng.choice(PRODUCTS),
        "product_name": rng.choice(TEXTS),
        **{level: rng.choice(LABELS) for level in ("main", "category", "product_type")},
        "original_price": rng.choice(prices),
        "special_price": rng.choice(prices),
        "quantity": rng.choice(quantities),
    }


def _generate_details_json(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_JSON)
    fields = _generate_product(rng, PRICE_TEXTS, QUANTITY_TEXTS) | rng.choice(
        EXTRA_DETAIL_FIELDS
    )
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.9
    }
    return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)


def _generate_users(rng: random.Random, first_day: str, step: timedelta) -> list[dict]:
    return [
        {
            "doc_id": f"{rng.randrange(25):024x}",
            "user_id": rng.choice([*USERS[:14], "u99"]),
            "email": rng.choice(["a@example.org", *TEXTS]),
            "gender": rng.choice(["F", "M", "female", "woman", " f", "ｆ", "", None]),
            "age": rng.choice([-1, 0, 1, 29, 30, 119, 120]),
            "country": rng.choice(
                ["china", "CHINA", " china", "vn", "Arabia", "America", "中国"]
            ),
            "credit_card": rng.choice([True, True, None]),
            "membership": rng.random() < 0.8,
            "register_date": at(
                rng.choice(["01-31 23:59", "03-01 00:00", "04-01 01:00"])
            ),
            "last_updated": at(f"{first_day} 00:00") + step * rng.randrange(12),
        }
        for _ in range(70)
    ]


def _generate_staged_records() -> list[tuple]:
    event_template = (
        "u1,s1,v1,2024-05-01,purchase,app,{},mail,,59:41.7,p1,,skin,,,{},8,{}"
    )
    user_template = "u1,,F,{},{},,{},39:00.0,2024-05-01"
    valid_events = [
        event_template.format('"a, ""b""\nc\\"', "10.5", "1"),
        event_template.format(" padded\\ ", "", "-9223372036854775808"),
        event_template.format('""', "-.5", ""),
    ]
    invalid_events = [
        event_template.format("a", *values)
        for values in [("NaN", 1), ("12d", 1), (1, "2.0")]
    ]
    valid_users = [
        user_template.format(30, '"Korea,\nSouth"', "TRUE"),
        user_template.format(-1, " ", "fAlse"),
    ]
    invalid_users = [
        user_template.format(*values)
        for values in [("3.0", "x", "true"), (3, "", "true"), (3, 3, 1)]
    ]
    files = {
        ("transaction", "transaction/2024-05-01.csv"): valid_events * 2,
        ("transaction", "a b+c=%41 é.csv"): [
            *valid_events,
            *invalid_events,
            "u1,s1",
            "#" + event_template,
        ],
        ("transaction", "_shifted.csv"): [
            "0," + valid_events[0],
            valid_events[1] + ",",
        ],
        ("transaction", "only header.csv"): [],
        ("user", "user/1.csv"): valid_users,
        ("user", "user/01.csv"): [*valid_users, *invalid_users, "", valid_users[0]],
    }
    lines = [
        (*file, number, text)
        for file, texts in files.items()
        for number, text in enumerate(["any,header", *texts], 1)
    ]
    return [(record_id, *line) for record_id, line in enumerate(reversed(lines))]


def _generate_export_lines(rng: random.Random, **sources: list[dict]) -> list[tuple]:
    """Generate document store export lines, including invalid values and malformed lines."""
    invalid_values = [
        None,
        1,
        2.5,
        "31",
        True,
        {},
        {"$date": "2024-02-30T00:00:00Z"},
        {"$oid": "ab"},
    ]

    def to_extended_json(value):
        if not isinstance(value, datetime):
            return value
        millis = {"$numberLong": str(int(value.timestamp()) * 1000)}
        return {
            "$date": rng.choice([f"{value:%FT%T}Z", f"{value:%FT%T}.250-03:30", millis])
        }

    lines = [("user", text) for text in MALFORMED_JSON[1:]] + [("product", "{}")]
    for source_name, rows in sources.items():
        for row in rows:
            document = {name: to_extended_json(value) for name, value in row.items()}
            document["_id"] = {"$oid": document.pop("doc_id")}
            if rng.random() < 0.5:
                document[rng.choice(sorted(document))] = rng.choice(invalid_values)
            lines.append((source_name, json.dumps(document)))
    return [(line_id, *line) for line_id, line in enumerate(lines + lines[-5:])]


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every dataset, keyed by dataset name."""
    rng = random.Random(seed)

    def sample_timestamp(first_day: str, num_days: int):
        return at(f"{first_day} 00:00") + timedelta(days=rng.randrange(num_days))

    history = _generate_activity(rng, "02-25", 60, 110)
    history = [
        row | _generate_product(rng, PRICES, [1, 1, 3, 0, -1, None]) for row in history
    ]
    documents = [
        row | {"details": _generate_details_json(rng)}
        for row in _generate_activity(rng, "04-28", 12, 70)
    ]
    documents += [
        row | {"details": _generate_details_json(rng)} for row in history[-20:]
    ]
    catalog = [
        _generate_product(rng, PRICES, [None])
        | {
            "doc_id": f"c{number}",
            "brand": rng.choice(TEXTS),
            "last_updated": sample_timestamp("03-10", 9),
        }
        for number in range(30)
    ]
    exposures = [
        (
            f"e{number}",
            rng.choice([*USERS, None]),
            rng.choice([*"abcdefg", None]),
            rng.choice(["control", "control", "new", "Control", None]),
            sample_timestamp("02-25", 60),
        )
        for number in range(90)
    ]
    source_names = [
        "website",
        "website",
        "access_log",
        "Website",
        "a/b=c",
        "007",
        "7",
        "..",
        "",
        None,
    ]
    mixed_docs = [
        (
            f"m{n}",
            rng.choice(source_names),
            sample_timestamp("04-29", 11),
            _generate_details_json(rng),
        )
        for n in range(120)
    ]
    consents = [
        ("u0", True),
        ("u0", False),
        ("u1", True),
        ("u1", "true"),
        ("u2", True),
        (3, True),
    ]
    for number, (user_id, consent) in enumerate(consents):
        body = json.dumps({"user_id": user_id, "newsletter": consent})
        mixed_docs.append((f"n{number}", "private_info", at("05-02 00:00"), body))
    configured_sources = [
        "user",
        "transaction",
        "product",
        "ab-test",
        "a/b=c",
        "",
        "user",
        "nowhere",
        None,
    ]
    return {
        "transaction_history": _add_duplicates_and_missing_values(rng, history),
        "transaction_docs": _add_duplicates_and_missing_values(
            rng, documents, gaps=0.04
        ),
        "user_history": _add_duplicates_and_missing_values(
            rng, _generate_users(rng, "02-10", timedelta(days=7))
        ),
        "user_docs": _add_duplicates_and_missing_values(
            rng, _generate_users(rng, "04-27", timedelta(days=1)), gaps=0.04
        ),
        "product_docs": _add_duplicates_and_missing_values(rng, catalog, gaps=0.1),
        "ab_test_docs": exposures,
        "mixed_docs": [*mixed_docs, *mixed_docs[:15], ("m-", "website", None, "{}")],
        "staged_records": _generate_staged_records(),
        "source_configs": [
            (1, "sources", ["old"]),
            (2, "sources", configured_sources),
            (3, "Sources", None),
        ],
        "store_export": _generate_export_lines(
            rng,
            user=_generate_users(rng, "04-27", timedelta(days=1)),
            transaction=[
                row | {"details": _generate_product(rng, PRICE_TEXTS, QUANTITY_TEXTS)}
                for row in _generate_activity(rng, "01-01", 90, 25)
            ],
        ),
        "transaction_feed": _simulate_arrivals(
            rng, _add_duplicates_and_missing_values(rng, documents, gaps=0.04)
        ),
    }
