"""Small tables with a learnable signal: fraud correlates with night hours and large amounts.

Each table ends with a few edge-case rows. All names and cards are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import timedelta

from cardsieve import schemas
from tests import awkward

CATEGORIES = ("grocery_pos", "shopping_net", "gas_transport", "home")
EDGE_CASE_ROW_COUNT = 15
CSV_HEADER = ",".join(["Unnamed: 0", *schemas.CARD.names[1:]])


def generate_clean_cards(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)

    def generate_card(row_id: int) -> dict:
        is_fraud = rng.random() < 0.2
        hour = rng.choice(
            (23, 0, 1, 2) if is_fraud and rng.random() < 0.7 else range(24)
        )
        return dict.fromkeys(schemas.CARD.names, "x") | {
            "row_id": row_id,
            "trans_date_trans_time": f"2024-06-{rng.randint(10, 28)} {hour:02}:15:00",
            "category": rng.choice(CATEGORIES),
            "amt": round(rng.lognormvariate(6.0 if is_fraud else 3.8, 0.8), 2),
            "gender": rng.choice("FM"),
            "state": rng.choice(("CA", "NY", "TX")),
            "lat": rng.uniform(30, 45),
            "long": rng.uniform(-120, -75),
            "city_pop": rng.randint(100, 900_000),
            "dob": f"{rng.randint(1950, 2000)}-03-04",
            "trans_num": f"t{seed}-{row_id}",
            "unix_time": 1_718_000_000 + row_id,
            "merch_lat": rng.uniform(30, 45),
            "merch_long": rng.uniform(-120, -75),
            "is_fraud": int(is_fraud),
        }

    return [generate_card(row_id) for row_id in range(count)]


def csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def csv_lines(cards: list[dict]) -> list[str]:
    return [
        CSV_HEADER,
        *(csv_line(card[name] for name in schemas.CARD.names) for card in cards),
    ]


def as_message(card: dict) -> dict:
    return card | {
        "transaction_id": card["trans_num"],
        "actual_is_fraud": card["is_fraud"],
    }


def as_payment(card: dict) -> dict:
    return dict.fromkeys(schemas.PAYMENT.names, "x") | {
        "transaction_id": card["trans_num"],
        "timestamp": card["trans_date_trans_time"].replace(" ", "T") + "Z",
        "merchant_category": card["category"],
        "amount": card["amt"],
        "location": {
            "city": "x",
            "country": "US",
            "lat": card["lat"],
            "lon": card["long"],
        },
        "is_fraud": bool(card["is_fraud"]),
    }


def as_external(card: dict) -> dict:
    return {
        "row_id": card["row_id"],
        "timestamp": card["trans_date_trans_time"],
        "transaction_amount": str(card["amt"]),
        "merchant_category": card["category"],
        "merch_lat": str(card["lat"]),
        "merch_long": str(card["long"]),
        "class": str(card["is_fraud"]),
    }


def envelopes(messages: list[dict]) -> list[dict]:
    """Wrap messages, then malformed payloads, in envelopes one second apart with ids from 0."""
    payloads = [*map(json.dumps, messages), *awkward.MALFORMED_PAYLOADS]
    return [
        {
            "message_id": n,
            "received_at": awkward.START_TIME + timedelta(seconds=n),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def card_lines(**datasets: list[dict]) -> list[dict]:
    lines = [
        {
            "dataset": dataset,
            "file_name": f"{dataset}.csv",
            "line_no": line_no,
            "line": line,
        }
        for dataset, cards in datasets.items()
        for line_no, line in enumerate([*csv_lines(cards), "", "7,too,short"], start=1)
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def generate_tables() -> dict[str, list[dict]]:
    train = generate_clean_cards(1, 900)
    test = generate_clean_cards(2, 400)
    edge_cases = awkward.generate_edge_case_tables(seed=3, rows=EDGE_CASE_ROW_COUNT)
    return {
        "card_train": train + edge_cases["card_train"],
        "card_test": test + edge_cases["card_test"],
        "card_csv_lines": card_lines(train=train, test=test),
        "card_messages": envelopes([as_message(card) for card in test]),
        "payment_history": [as_payment(card) for card in train]
        + edge_cases["payment_history"],
        "payment_messages": envelopes([as_payment(card) for card in test]),
        "external_txns": [as_external(card) for card in test]
        + edge_cases["external_txns"],
        "category_map": edge_cases["category_map"],
    }
