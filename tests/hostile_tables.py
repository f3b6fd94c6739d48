"""Generate random, adversarial input tables that still conform to the schemas.

The data is heavily skewed: one order, one line, one header id and one duplicated row each account for a large share
of their table. Nulls, ties and boundary values are common. All data is synthetic, and malformed text is intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from parcelwatch.sources import schemas
from tests.builders import write_tables

HOT_ORDER = 7
EXTREME_IDS = [0, -1, -(2**63), 2**63 - 1]

STATUSES = ["Complete"] * 5 + [
    "Pending",
    "Canceled",
    "CANCELED",
    "Canceled ",
    "Cancelled",
    "",
    None,
]
EXTERNAL = [
    "New",
    "Accepted",
    "Accepted",
    "Shipped",
    "BACKORDERED",
    "Failed",
    "x" * 98 + "FAIL",
    "",
    None,
]
CARRIERS = ["Zelvo", "ZELVO", "Älv, Ltd.", "", None, None]
CODES = ["-1000", "-1001", " -1002 ", "3", "03", "3\t", "", "99", None]
PLACEHOLDERS = ["", " ", "N/A", "000", ",", ",,,,,T1", "t1 ", "T1", "📦9" * 140, "￮1"]
TIME_TEXTS = [
    "2024-02-13 10:00:00",
    "2024-02-14 00:00:00",
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59",
    "2023-02-29 00:00:00",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2024-02-13 24:00:00",
    "2024-02-13T10:00:00",
    "2024-2-13 10:00:00",
    "2024-02-13 10:00:00\n",
    " 2024-02-13 10:00:00",
    "2024-02-13 10:00:00.5",
    "2024-02-13",
    "",
    None,
]
MONEY_TEXTS = [
    "12.50",
    "7",
    "-0.004",
    "1.005",
    "-1.005",
    "0.0049999999999999999999999999999999999999999",
    "99999999.994",
    "99999999.995",
    "-999999999",
    "9" * 45,
    "0" * 45 + "1.5",
    "1e3",
    "+1",
    ".5",
    "5.",
    " 5",
    "5\n",
    "$5",
    "1,5",
    "٣",
    "",
    None,
]
COUNTRIES = [
    "US",
    "us",
    "United States",
    "UNITED STATES OF AMERICA",
    "USA",
    "U.S.",
    "US ",
    "México",
    "",
    None,
]
ADDRESSES = [
    "12 Mainbrook Street",
    "12 mainbrook street.",
    "12 Mainbrook Stret",
    "121 Mainbrook Street",
    "PO Box 9",
    "POBox 9",
    "P.O. Box 12",
    "1 Expo Box Ln",
    "pxo. box 1",
    "x" * 246 + " po box 1",
    "置き配 12 𠮷田通り",
    "置き配 12 𠮷田通",
    "ab",
    "",
    None,
]


def write_adversarial_tables(directory: Path, seed: int) -> str:
    generator = _RowGenerator(seed)
    changes = [
        generator.change(change_id)
        for change_id in generator.sample(range(10_000), 2200)
    ]
    return write_tables(
        directory,
        fulfillments=generator.with_copies([generator.line() for _ in range(2000)])
        + _build_blank_tracking_lines(),
        order_headers=generator.with_copies([generator.header() for _ in range(700)]),
        order_baseline=generator.with_copies(
            [
                generator.saved(order_id)
                for order_id in [None, *EXTREME_IDS, *range(1, 500)]
            ]
        ),
        fulfillment_changes=generator.with_copies(changes),
        order_exports=[
            generator.export(export_id)
            for export_id in generator.sample(range(10_000), 400)
        ],
        monitor_runs=[
            {
                "run_id": run_id,
                "as_of": datetime(2024, 2, 6) + timedelta(hours=12 * half_day),
            }
            for run_id, half_day in enumerate(generator.sample(range(44), 18))
        ],
        phrase_rules=[
            {
                "rule_id": rule_id,
                "detector": detector,
                "field_name": field,
                "phrase": phrase,
            }
            for rule_id, (detector, field, phrase) in enumerate(
                [
                    ("box", "shipping_address_line1", "P.O"),
                    ("box", "shipping_address_line1", "box"),
                    ("a/b=c", "shipping_country", "MÉX"),
                    ("007", "shipping_address_line1", "置き配"),
                    ("", "site_name", "%"),
                    ("box", "total_price", "1"),
                    ("box", "SITE_NAME", "shop"),
                    ("blank", "site_name", ""),
                ]
            )
        ],
    )


def _build_blank_tracking_lines() -> list[dict]:
    """Build the lines of an unshipped order whose aggregated tracking list is over a thousand commas."""
    return [
        {
            "order_id": 900,
            "delivery_status": "Pending",
            "created_date_utc": "2024-02-01",
        }
    ] * 1100


class _RowGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 20)
            + [self.choice(rows)] * (len(rows) // 4)
        )
        return self.sample(rows, len(rows))

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def order_id(self) -> int:
        return self.choices(
            [HOT_ORDER, self.choice(EXTREME_IDS), self.randrange(1, 600)], [33, 2, 65]
        )[0]

    def moment(self) -> datetime:
        day_offset = self.choice(
            [-40, -31, -30, -29, -9, -5, -4, -3, -2, -2, -2, -1, -1, 0, 0, 1, 6, 7]
        )
        hour = self.choice([0, 4, 8, 12, 12, 17])
        microsecond = self.choice([0, 0, 0, 1, -1])
        return datetime(2024, 2, 14) + timedelta(
            days=day_offset, hours=hour, microseconds=microsecond
        )

    def tracking_number(self) -> str | None:
        return self.choices(
            [None, self.choice(PLACEHOLDERS), f"T{self.randrange(900)}"], [2, 1, 2]
        )[0]

    def line(self) -> dict:
        return {
            "order_id": self.maybe(self.order_id()),
            "fulfillment_seq": self.maybe(self.choice([1, 1, 2, self.randrange(300)])),
            "created_date_utc": self.maybe(self.moment()),
            "updated_date_utc": self.maybe(self.moment()),
            "delivery_status": self.choice(STATUSES),
            "tracking_number": self.tracking_number(),
            "shipping_carrier": self.choice(CARRIERS),
            "shipping_class": self.choice(["Ground", "GROUND", "Ground", "Air", None]),
            "distribution_center_id": self.choice(CODES),
            "external_fulfillment_status": self.choice(EXTERNAL),
            "shipped_date_utc": self.choice(TIME_TEXTS[:3] * 4 + TIME_TEXTS),
        }

    def change(self, change_id: int) -> dict:
        line = self.line()
        key = {
            "order_id": self.order_id(),
            "fulfillment_seq": line["fulfillment_seq"] or 1,
        }
        return {**line, **key, "change_id": change_id, "received_at": self.moment()}

    def saved(self, order_id: int | None) -> dict:
        return {
            "order_id": order_id,
            "tracking_number_count": self.choice([0, 1, 1, 1, 2]),
            "tracking_number_list": self.choice(
                ["", "T1,T2", "N/A,T10", "é" * 248, "é" * 249]
            ),
            "external_fulfillment_status_list": self.choice(
                ["", "Accepted", "New,FAILED"]
            ),
        }

    def header(self) -> dict:
        phone_suffix = self.randrange(100, 300)
        string_values = {
            field.name: self.choice([None, "", field.name, "é📦" * 130])
            for field in schemas.ORDER_HEADERS
            if field.dataType.typeName() == "string"
        }
        return {
            **string_values,
            "id": self.maybe(self.order_id()),
            "site_name": self.choice(["Shop", "shop", "100% Marché", "", None]),
            "total_price": self.maybe(
                self.choice(["0.00", "-5.25", "19.99", "99999999.99"])
            ),
            "payment_date_utc": self.maybe(self.moment()),
            "shipping_status": self.choice(["Shipped", "shipped", "Unshipped ", None]),
            "buyer_email_address": self.choice(
                [
                    None,
                    "none",
                    " B1@Example.com ",
                    *(f"b{self.randrange(700)}@example.com" for _ in range(5)),
                ]
            ),
            "billing_daytime_phone": self.choice(
                [
                    None,
                    "111-111-1111",
                    "55501",
                    f"555-0{phone_suffix}",
                    f"(555) 0{phone_suffix}",
                ]
            ),
            "shipping_address_line1": self.choice(ADDRESSES),
            "shipping_postal_code": self.choice(
                ["q1", " Q1 ", "00501", "00501", " ", None]
            ),
            "shipping_country": self.choice(COUNTRIES),
        }

    def export(self, export_id: int) -> dict:
        samples_by_type = {"decimal": MONEY_TEXTS, "timestamp_ntz": TIME_TEXTS}
        raw_values = {
            field.name: self.choice(samples_by_type[field.dataType.typeName()])
            for field in schemas.ORDER_HEADERS
            if field.dataType.typeName() in samples_by_type
        }
        return {
            **self.header(),
            **raw_values,
            "export_id": export_id,
            "exported_at": self.moment(),
        }
