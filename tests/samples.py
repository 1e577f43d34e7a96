"""Raw tables for tests. All rows are synthetic, and many are deliberately corrupted."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import SCHEMAS, table_path

USERS = [f"U{i}" for i in range(1, 30)] + ["u1", " U2", "UＡ", "U\U0001f600"]
MERCHANTS = [f"M{i}" for i in range(1, 14)]
COUNTRIES = ["XA"] * 5 + ["XB", "XB", "XC", " xa ", "zz", "", "  ", None]
CURRENCIES = ["USD"] * 5 + ["QAA", "QAA", " qaa", "QBB", "QCC", "QDD", "QEE", "", None]
STATUSES = (
    ["success"] * 12 + ["failed"] * 3 + ["refunded"] * 3 + ["pending", " Chargeback"]
)
DIRTY_STATUSES = ["REFUND", " success ", "success\t", "expired", "échoué", "", None]
METHODS = ["card"] * 4 + ["wallet", "wallet", " CARD ", " ", "", None]
DIRTY_AMOUNTS = [
    "1.005",
    "-1.005",
    "1e2",
    " 7 ",
    "0",
    "9,50",
    "n/a",
    "",
    None,
    "1e17",
    "9" * 16,
]
INVALID_TIMESTAMPS = [
    "2024-02-30 12:00:00",
    "0000-00-00 00:00:00",
    "2024",
    "now",
    "",
    None,
]
# A leap day, month boundaries, and a time in New York's daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2024-03-01T00:00:00",
    " 2024-03-10 02:30:00 ",
    "2024-03-31 23:59:59",
    "2024-04-01 00:00:00",
]


def payment(payment_id: str, **values) -> dict:
    """Return a valid raw payment, with fields overridden by ``values``."""
    return {
        "payment_id": payment_id,
        "order_id": f"O-{payment_id}",
        "user_id": "U1",
        "merchant_id": "M1",
        "country_code": "XA",
        "currency": "USD",
        "amount": "10.00",
        "status": "success",
        "payment_method": "card",
        "created_at": "2024-03-05 12:00:00",
        "paid_at": None,
    } | values


def make_message(
    message_id: int, published_at: str, payload: dict | str | None
) -> dict:
    return {
        "message_id": message_id,
        "published_at": datetime.datetime.fromisoformat(published_at),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def write_parquet_file(path: Path | str, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder``; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_parquet_file(table_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate raw tables with ties, nulls, duplicates, extreme values and key skew.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    ids = [f"P{i}" for i in range(900)] + ["p1", "P1 ", "PＡ", "P\U0001f600"]
    payments = [
        _generate_dirty_payment(rng, _choose_skewed(rng, ids)) for _ in range(1500)
    ]
    payments += [
        row | {"status": rng.choice(STATUSES)} for row in rng.sample(payments, 80)
    ]
    batch_rows = [
        _generate_dirty_payment(
            rng, _choose_skewed(rng, ids + [f"N{n}" for n in range(99)])
        )
        for _ in range(200)
    ]
    batch_rows += rng.sample(payments, 20) + [
        row | {"amount": "1"} for row in rng.sample(payments, 20)
    ]
    batch_rows.append(payment("N100", created_at="2024-05-02 08:00:00"))
    delivery_dates = [datetime.date(2024, 5, day) for day in (1, 2, 4)]
    return {
        "raw_payments": payments,
        "raw_users": [
            _generate_dirty_user(rng, user) for user in USERS[:24] + USERS[-2:]
        ],
        "raw_merchants": [
            _generate_dirty_merchant(rng, merchant)
            for merchant in MERCHANTS[:-1] + ["M99"]
        ],
        "raw_currencies": _generate_currencies(),
        "raw_currency_rates": _generate_rates(rng),
        "raw_payment_batches": [
            row | {"delivered_on": rng.choice(delivery_dates)} for row in batch_rows
        ],
        "raw_user_changes": _generate_user_changes(rng),
        "payment_messages": _generate_messages(rng, payments),
        "raw_rate_batches": [
            row | {"delivered_on": datetime.date(2024, 5, rng.choice([2, 3, 5]))}
            for row in _generate_rates(rng)
        ],
    }


def _choose_skewed(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_corrupt(rng: random.Random, value, dirty_values: list):
    return rng.choice(dirty_values) if rng.random() < 0.1 else value


def _generate_dirty_payment(rng: random.Random, payment_id: str) -> dict:
    created_at = datetime.datetime(2024, 2, 20) + datetime.timedelta(
        hours=rng.randrange(0, 1300, 6)
    )
    paid_at = created_at + datetime.timedelta(
        seconds=rng.choice([-60, 0, 5, 5, 90, 4000, 200_000])
    )
    return {
        "payment_id": payment_id,
        "order_id": _maybe_corrupt(
            rng, _choose_skewed(rng, [f"O{n}" for n in range(400)]), ["", None]
        ),
        "user_id": _maybe_corrupt(rng, _choose_skewed(rng, USERS), ["", None]),
        "merchant_id": _maybe_corrupt(rng, _choose_skewed(rng, MERCHANTS), ["", None]),
        "country_code": rng.choice(COUNTRIES),
        "currency": rng.choice(CURRENCIES),
        "amount": _maybe_corrupt(rng, f"{rng.uniform(1, 200):.2f}", DIRTY_AMOUNTS),
        "status": _maybe_corrupt(rng, rng.choice(STATUSES), DIRTY_STATUSES),
        "payment_method": rng.choice(METHODS),
        "created_at": _maybe_corrupt(
            rng, str(created_at), INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS
        ),
        "paid_at": _maybe_corrupt(
            rng, str(paid_at), INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS
        ),
    }


def _generate_dirty_user(rng: random.Random, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "country_code": rng.choice(COUNTRIES),
        "vip_level": rng.choice(
            ["0", "1", "1", " 2 ", "03", "-1", "gold", "9" * 11, "", None]
        ),
        "registered_at": rng.choice(
            ["2023-12-31 23:59:59"] * 4 + BOUNDARY_TIMESTAMPS + INVALID_TIMESTAMPS[-3:]
        ),
        "is_active": rng.choice(["1", "0", " YES ", "t", "true\t", "unsure", "", None]),
    }


def _generate_dirty_merchant(rng: random.Random, merchant_id: str) -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_name": rng.choice(
            ['"Quoted", Ltd.', "two\nlines \\ 商店", "Same", "Same", None]
        ),
        "category": rng.choice(["games", " Games ", "CAFÉS", "unknown", " ", None]),
        "country_code": rng.choice(COUNTRIES),
        "created_at": rng.choice(BOUNDARY_TIMESTAMPS + INVALID_TIMESTAMPS),
        "is_active": rng.choice(["1", "no", "Y", None]),
    }


def _generate_currencies() -> list[dict]:
    rates = {
        "USD": "1",
        "QAA": "0.5",
        " qaa ": " 2.8400005 ",
        "QBB": "unquoted",
        "qcc": "3.1e-5",
        "QZZ": "-1",
    }
    return [
        {"currency_code": code, "currency_name": code.strip() * 2, "to_usd_rate": rate}
        for code, rate in rates.items()
    ]


def _generate_rates(rng: random.Random) -> list[dict]:
    rate_dates = [
        str(datetime.date(2024, 2, 25) + datetime.timedelta(weeks=week))
        for week in range(7)
    ]
    return [
        {
            "currency_code": rng.choice(["USD", "QAA", " qaa", "QBB", "QDD", None]),
            "rate_date": _maybe_corrupt(
                rng, rng.choice(rate_dates), ["2024-02-30", "n/a", None]
            ),
            "to_usd_rate": rng.choice(
                [f"{rng.uniform(0.1, 3):.8f}"] * 3 + ["n/a", None]
            ),
        }
        for _ in range(60)
    ]


def _generate_user_changes(rng: random.Random) -> list[dict]:
    start = datetime.datetime(2024, 2, 20)
    changes = [
        _generate_dirty_user(rng, _choose_skewed(rng, USERS))
        | {
            "change_id": change_id,
            "changed_at": start + datetime.timedelta(days=rng.randrange(55)),
        }
        for change_id in range(200)
    ]
    return changes + rng.sample(changes, 20)


def _generate_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    """Generate a few hours of messages across a month end, with late, undated and future events."""
    start = datetime.datetime(2024, 3, 31, 21)
    messages = []
    for message_id in range(600):
        created_at = start + datetime.timedelta(minutes=rng.randrange(400))
        delay = rng.choice([2] * 12 + [-30, 3600, 3600.000001, 90_000, -400_000])
        fields = rng.choice(payments) | {
            "created_at": _maybe_corrupt(rng, str(created_at), INVALID_TIMESTAMPS)
        }
        fields["payment_id"] = _maybe_corrupt(
            rng, fields["payment_id"], [f"F{message_id}", "", None]
        )
        text = json.dumps(fields)
        payload = _maybe_corrupt(
            rng, text, [text[:-1], f"[{text}]", text + "}", "ping", "", None]
        )
        published_at = created_at + datetime.timedelta(seconds=delay)
        messages.append(make_message(message_id, str(published_at), payload))
    messages += rng.sample(messages, 60) + [messages[0]] * 300
    rng.shuffle(messages)
    return messages
