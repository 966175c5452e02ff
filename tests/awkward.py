"""Small versions of every table, populated with edge-case values.

All names, cards and deliberately corrupted strings are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from cardsieve import schemas
from cardsieve.operators.categories import CATEGORY_GROUPS
from tests.support import write_rows

START_TIME = datetime(2024, 11, 1)

EXTERNAL_SCHEMA = schemas.build_schema(
    row_id=schemas.LONG,
    **dict.fromkeys(
        "txn_ref date timestamp transaction_amount merchant_category latitude longitude "
        "merch_lat merch_long class label".split(),
        schemas.TEXT,
    ),
)

TABLE_SCHEMAS = {
    "card_train": schemas.CARD,
    "card_test": schemas.CARD,
    "card_csv_lines": schemas.CARD_LINE,
    "card_messages": schemas.ENVELOPE,
    "payment_messages": schemas.ENVELOPE,
    "payment_history": schemas.PAYMENT,
    "external_txns": EXTERNAL_SCHEMA,
    "wallet_ledger": schemas.LEDGER,
    "scored_txns": schemas.SCORED,
    "service_logs": schemas.LOG_LINE,
    "category_map": schemas.CATEGORY_MAP,
}

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
AMOUNTS = [
    -5.0,
    -1.0,
    -0.5,
    0.0,
    12.5,
    99.99,
    100.0,
    499.99,
    500.0,
    1999.99,
    2000.0,
    3000.0,
]
AMOUNTS += [3000.01, 1e9, *NULL_AND_NON_FINITE]
LATITUDES = [
    0.0,
    40.0,
    40.01,
    -45.0,
    45.0,
    60.0,
    60.01,
    -61.0,
    90.0,
    123.0,
    *NULL_AND_NON_FINITE,
]
LONGITUDES = [0.0, 1.0, 180.0, -180.0, -73.5, 400.0, *NULL_AND_NON_FINITE]
SCORES = [
    -0.2,
    -0.0,
    0.0,
    0.05,
    0.1,
    0.15,
    0.33335,
    0.5,
    0.6,
    0.99995,
    1.3,
    None,
    math.nan,
]
LABELS = [0, 0, 0, 1, 1, -1, 2, None]
TEXTS = ["", " ", "a", "A", " a", "é", "￮", "😀", 'x,"y"', "(none)", "long" * 900, None]
CATEGORIES = [
    "travel",
    "TRAVEL",
    " travel",
    "gas_transport",
    "home|misc_pos",
    "electronics",
]
CATEGORIES += ["Grocery_Net", "misc_net", "café", "", None]
CARD_TIMESTAMPS = [
    *(f"2024-06-16 {hour:02}:30:00" for hour in (0, 5, 6, 21, 22)),
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-06-17 00:00:00",
    "2024-07-06 12:00:00",
    "2023-02-29 10:00:00",
    "2024-06-16 24:00:00",
    "2024-06-16 10:00:60",
    "2024-6-16 10:00:00",
    "2024-06-16T10:00:00",
    "2024-06-16 10:00:00\n",
    " 2024-06-16 10:00:00",
    "2024-06-16",
    "",
    None,
]
ISO_TIMESTAMPS = CARD_TIMESTAMPS + [
    "2024-10-31T23:59:59.999999999Z",
    "2024-10-01T00:10:00.5+05:30",
    "2024-12-31T22:00:00-08:00",
    "2024-10-01T04:00:00-00:45",
    "2024-10-01T04:00:00.12345+23:59",
    "2024-10-01T04:00:00.1234567890Z",
    "2024-10-01T04:00:00+0530",
    "2024-10-01T04:00:00z",
    "2024-10-01T04:00",
]
NUMERIC_STRINGS = [
    "7",
    "+7",
    "-3.9",
    " 81.32 ",
    "\t5",
    "1.2e+01",
    ".5",
    "5.",
    "512.8",
    "$4.20",
]
NUMERIC_STRINGS += ["4,20", "NaN", "inf", "1e999", "0x10", "4d", "1_000", "٣"]
NUMERIC_STRINGS += ["3000000000", "1e30", ""]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "null",
    "[]",
    "7",
    '"text"',
    '{"transaction_id": "cut',
]
MALFORMED_PAYLOADS += [
    '{"transaction_id": "a"} junk',
    '{"transaction_id": "a"}{}',
    "{}",
    "[{}]",
]
MALFORMED_PAYLOADS += [
    "{'transaction_id': 'a'}",
    ' {"transaction_id": ""}\n',
    '{"Transaction_ID": "a"}',
]
MALFORMED_PAYLOADS += [
    '{"transaction_id": "a"}]',
    '{"transaction_id": "a"},{}',
    '{"amt": tru, "a": 1}',
]
WRONG_TYPES = [None, "12", "NaN", 12, 2.5, 2**40, True, [1], {"a": {"b": 1}}]
LOG_MESSAGES = [
    "[Producer] Sent [FRAUD] transaction {id} — $12.50",
    "[Producer] Sent [legit] transaction {id} — $4.20.7",
    "[Producer] Sent [legit] transaction {id} — $.5 (queued)\r",
    "x[Producer] Sent [legit] transaction {id} — $1 [Producer] Sent [FRAUD] transaction z — $2",
    "[Producer] Sent [fraud] transaction {id} — $3.00",
    "[Producer] Sent [legit] transaction {id} - $3.00",
    "[Producer] Sent [legit] transaction tx_{id} — $3.00",
    "[Producer] Sent [legit] transaction {id} — $-3.00",
    "[Producer] Sent [FRAUD] transaction {id} — $9 Error response",
    "No such container: x",
    "first line\nsecond line",
    "",
]
LOG_TIMESTAMP_PREFIXES = [
    "2024-11-01T09:00:00.123456789Z ",
    " 2024-10-31T23:59:59Z\t ",
    "XYZ ",
    "Z ",
    "",
]
LOG_TIMESTAMP_PREFIXES += ["2024-11-01T09:00:00+00:00 "]


class EdgeCaseGenerator:
    """Generates rows by sampling the lists above. A third of the rows share one hot key."""

    def __init__(self, seed: int, rows: int):
        self.pick = random.Random(seed).choice
        self.chance = random.Random(seed)
        self.rows = rows

    def ids(self) -> list[int]:
        return self.chance.sample(range(-(2**61), 2**61), self.rows)

    def transaction(self) -> str:
        return self.pick(
            ["hot", f"t{self.chance.randrange(self.rows)}", self.pick("abcAB")]
        )

    def time(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick([0, 2]), seconds=self.pick([0, 9.999999, 10, 61])
        )

    def card(self) -> dict:
        defaults = {field.name: self.pick(TEXTS) for field in schemas.CARD}
        return defaults | {
            "trans_date_trans_time": self.pick(CARD_TIMESTAMPS),
            "category": self.pick(CATEGORIES),
            "amt": self.pick(AMOUNTS),
            "lat": self.pick(LATITUDES),
            "long": self.pick(LONGITUDES),
            "merch_lat": self.pick(LATITUDES),
            "merch_long": self.pick(LONGITUDES),
            "city_pop": self.pick([-2, -1, 0, 5000, None]),
            "unix_time": self.pick([0, 1700000000, None]),
            "dob": self.pick(
                ["1980-02-29", "2030-01-01", "1981-02-29", "1980-2-9", "", None]
            ),
            "trans_num": self.pick([self.transaction()] * 6 + ["", None]),
            "is_fraud": self.pick(LABELS),
        }

    def payment(self) -> dict:
        location = {
            "city": self.pick(TEXTS),
            "country": self.pick(["US", "US", "us", "USA", "US\n", None]),
            "lat": self.pick(LATITUDES),
            "lon": self.pick(LONGITUDES),
        }
        return {field.name: self.pick(TEXTS) for field in schemas.PAYMENT} | {
            "transaction_id": self.transaction(),
            "timestamp": self.pick(ISO_TIMESTAMPS),
            "merchant_category": self.pick(CATEGORIES + ["food", "retail"]),
            "amount": self.pick(AMOUNTS),
            "currency": self.pick(["USD", "USD", "usd", None]),
            "location": self.pick([location] * 6 + [None]),
            "is_fraud": self.pick([False, False, True, None]),
        }

    def card_message(self) -> dict:
        card = self.card()
        card |= {
            "transaction_id": card["trans_num"],
            "actual_is_fraud": card["is_fraud"],
        }
        return {name: card[name] for name in schemas.CARD_MESSAGE.names}

    def _damaged(self, fields: dict) -> dict:
        corrupted = {}
        for name, value in fields.items():
            if isinstance(value, dict):
                value = self._damaged(value)
            if (
                isinstance(value, float)
                and not math.isfinite(value)
                or self.chance.random() < 0.08
            ):
                value = self.pick(WRONG_TYPES)
            if self.chance.random() > 0.04:
                corrupted[name] = value
        return corrupted | self.pick(
            [{}, {}, {"Amt": 1, 'new "é"': self.pick(WRONG_TYPES)}]
        )

    def envelopes(self, message_factory) -> list[dict]:
        payloads = MALFORMED_PAYLOADS + [
            json.dumps(self._damaged(message_factory())) for _ in range(self.rows)
        ]
        return [
            {"message_id": message_id, "received_at": self.time(), "payload": payload}
            for message_id, payload in zip(self.ids(), payloads)
        ]

    def csv_line(self) -> str:
        card = self.card()
        values = [
            (
                card[field.name]
                if field.dataType == schemas.TEXT
                else self.pick(NUMERIC_STRINGS)
            )
            for field in schemas.CARD
        ]
        values[-1] = self.pick(["1", "0", " yes ", "TRUE", "1.0", "", "3000000000"])
        values = [(value or "").replace("\n", "") for value in values] + ["surplus"]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            values[: self.pick([21] * 8 + [3, 20, 22])]
        )
        return self.pick([buffer.getvalue()] * 12 + ["", " \t", '1,x,"never closed,3'])

    def card_lines(self) -> list[dict]:
        files = [
            ("train", "a.csv"),
            ("train", "b.csv"),
            ("test", "a.csv"),
            ("", "odd.csv"),
        ]
        positions = [(*file, 1) for file in (*files, ("test", "empty.csv"))]
        positions += [(*self.pick(files), line_no) for line_no in range(2, self.rows)]
        return [
            {
                "line_id": line_id,
                "dataset": dataset,
                "file_name": file_name,
                "line_no": line_no,
            }
            | {"line": self.csv_line()}
            for line_id, (dataset, file_name, line_no) in zip(self.ids(), positions)
        ]

    def external(self) -> dict:
        numeric_columns = (
            "transaction_amount latitude longitude merch_lat merch_long class".split()
        )
        return {
            name: self.pick([*NUMERIC_STRINGS, None]) for name in numeric_columns
        } | {
            "txn_ref": self.transaction(),
            "date": "2024-01-01",
            "timestamp": self.pick(ISO_TIMESTAMPS),
            "merchant_category": self.pick(CATEGORIES),
            "label": "1",
        }

    def movement(self) -> dict:
        amount_columns = [
            field.name for field in schemas.LEDGER if field.dataType == schemas.NUMBER
        ]
        return {name: self.pick(AMOUNTS) for name in amount_columns} | {
            "step": self.pick([1, 744, None]),
            "type": self.pick(
                ["TRANSFER", "CASH_OUT", "transfer", "PAYMENT", "(none)", "", None]
            ),
            "isfraud": self.pick(LABELS),
            "isflaggedfraud": self.pick(LABELS),
        }

    def scored(self) -> dict:
        scores = {
            f"{model}_score": self.pick([*SCORES, self.chance.random()])
            for model in ("lr", "rf")
        }
        return scores | {
            "xgb_score": self.pick(SCORES),
            "transaction_id": self.transaction(),
            "batch_id": self.pick([-3, 2**60, 2**60 + 1, 2**60 + 1, *range(0, 36, 3)]),
            "trans_date_trans_time": self.pick(CARD_TIMESTAMPS),
            "amt": self.pick(AMOUNTS),
            "merchant": self.pick(TEXTS),
            "category": self.pick(CATEGORIES),
            "state": self.pick(TEXTS),
            "actual_is_fraud": self.pick(LABELS),
            "prediction_timestamp": self.time(),
        }

    def log_line(self) -> dict:
        text = self.pick(LOG_TIMESTAMP_PREFIXES) + self.pick(LOG_MESSAGES).format(
            id=self.transaction()
        )
        service = self.pick(["producer"] * 6 + ["Producer", "consumer", ""])
        return {"service": service, "line": self.pick([text] * 15 + [None])}

    def numbered(self, row_factory, id_col: str) -> list[dict]:
        return [row_factory() | {id_col: row_id} for row_id in self.ids()]

    def repeated(self, row_factory) -> list[dict]:
        rows = [row_factory() for _ in range(self.rows)]
        return rows + rows[: self.rows // 5]


def category_map() -> list[dict]:
    return [
        {"category": category, "merchant_category": group}
        for group, categories in CATEGORY_GROUPS.items()
        for category in categories
    ]


def generate_edge_case_tables(seed: int = 7, rows: int = 400) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed, rows)
    return {
        "card_train": generator.numbered(generator.card, "row_id"),
        "card_test": generator.numbered(
            lambda: generator.card() | {"state": generator.pick("aZ")}, "row_id"
        ),
        "card_csv_lines": generator.card_lines(),
        "card_messages": generator.envelopes(generator.card_message),
        "payment_messages": generator.envelopes(generator.payment),
        "payment_history": generator.repeated(generator.payment),
        "external_txns": generator.numbered(generator.external, "row_id"),
        "wallet_ledger": generator.numbered(generator.movement, "row_id"),
        "scored_txns": generator.repeated(generator.scored),
        "service_logs": generator.numbered(generator.log_line, "line_id"),
        "category_map": category_map(),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]], parts: int = 3) -> str:
    """Write each table as a folder of ``parts`` Parquet files."""
    for name, rows in tables.items():
        for part in range(parts):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            write_rows(path, rows[part::parts], TABLE_SCHEMAS[name])
    return str(folder)
