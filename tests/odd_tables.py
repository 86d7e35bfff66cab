"""Synthetic input tables for the tests, with deliberately dirty text, numbers and keys."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support import ACTIVE, CANCELLED

LOAD_DATES = [date(2024, 1, 1), date(2024, 4, 1), date(2024, 7, 1), date(2025, 1, 1)]
# Only this batch has null order dates and product names, so it is the only one a strict refresh rejects.
INVALID_LOAD_DATE = LOAD_DATES[1]

_PRODUCT_BUNDLES = [
    [
        "alpha face cream day",
        "alpha face cream night",
        "beta lip tint red",
        "gamma soap",
    ],
    ["Sữa rửa mặt dịu", "Kem chống nắng", "Son", "😀 mặt nạ", "～ wide"],
]
_EDGE_CASE_NAMES = [
    " gamma soap ",
    "Gamma Soap",
    "beta\tlip\r\ntint",
    "a" + " " * 9 + "b c",
    "a b" + " " * 9 + "c",
    "a\u00a0b c d e",
    'say "hi", \\ now',
    "Su\u031b\u0303a rửa mặt",
    "",
    " ",
    "\t",
    "--",
]
_REGULAR_EMAILS = [f"c{number}@shop.example" for number in range(25)]
_ORDER_VALUES = {
    "customer_name": ["An", " An", "Bình", "😀", "～", "--", "", None],
    "customer_email": [
        *_REGULAR_EMAILS,
        "C1@shop.example",
        " c2@shop.example",
        "--",
        "",
        None,
    ],
    "traffic_source": ["Direct", "Direct", "Social", " Social", "", None],
    "branch": [
        "North – A",
        "North-East – B",
        "South - C",
        "Online",
        "--",
        " – D",
        None,
    ],
    "province": ["Hill", "Hill ", "Bay", "", None],
    "district": ["One", "Two", "", None],
    "order_status": [
        *[ACTIVE] * 12,
        CANCELLED,
        f" {CANCELLED} ",
        "Hu\u0309y",
        "Đã hủy",
        "Hoàn hàng",
        "😀😀",
        "",
        None,
    ],
    "payment_method": ["Cash", "Card", "", None],
}
_LINE_VALUES = {
    "manufacturer": [
        *["M1"] * 8,
        "M2",
        "M2 ",
        " M2",
        "--",
        "-- ",
        " --",
        "",
        " ",
        None,
    ],
    "product_category": [*["Care"] * 5, "Colour", "Colour", "--", "", None],
    "product_version": [None, None, "", "50ml", " 50ml", "30ml"],
    "revenue": [*[100] * 6, 250, 250, 2**31 - 1, -(2**31), 0, None],
    "discount_amount": [
        0.0,
        -10.0,
        -10.0,
        5.0,
        -0.125,
        -1.005,
        -33.333333333333336,
        -1e300,
        None,
    ],
    "total_invoice": [100.0, 90.0, 90.5, 91.0, -0.004, -0.005, 1e17, None],
    "amount_received": [100.0, -1.0, None],
    "quantity": [*[1] * 6, 3, 2**31 - 1, 0, -1, None],
    "shipping_fee": [0, 0, 15, None],
}
_EXPORT_VALUES = {
    "traffic_source": ["Direct", "direct", "Partner", " Partner", "", None],
    "referral": [
        "https://m.pinboard.example/a?b=c",
        "HTTPS://PINboard.example:8443/x y",
        "http://pin.example#pinboard",
        "http://other.example/pinboard",
        " \thttp://sear\nch.example?q",
        "//pin.example/x",
        "android-app://u@lone.example",
        "pin.example/x",
        "http://[bad/",
        "http://[::1]/",
        "http:///path",
        "1http://pin.example/",
        "",
        None,
    ],
}
_EXPORT_NAMES = [
    "--",
    "--",
    " --",
    "[Gift] mini",
    "mini [QUÀ TẶNG]\u00a0",
    "\t[quà tặng không bán] a  b [gift]",
    "[gi[gift]ft]",
    "[gift]",
    "[qua tang] mini",
    "gift box",
    "alpha face creams day",
    "x" * 256,
]
_EXPORT_EMAILS = [
    "Tester@shop.example",
    "a@TEST.example",
    "attest@shop.example",
    " test@shop.example",
]


def _sample_values(rng: random.Random, values_by_column: dict[str, list]) -> dict:
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_order_lines(
    rng: random.Random, order_id: int | None, load_date: date
) -> list[dict]:
    is_invalid_batch = load_date == INVALID_LOAD_DATE
    order_date = load_date - timedelta(rng.choice([1, 2, 3, 30, 60, 367]))
    order_fields = {
        **_sample_values(rng, _ORDER_VALUES),
        "order_id": order_id,
        "load_date": load_date,
        "order_date": order_date,
    }
    bundle = rng.choice(_PRODUCT_BUNDLES)
    product_names = [name for name in bundle if rng.random() < 0.7] + rng.sample(
        _EDGE_CASE_NAMES, rng.randrange(3)
    )
    lines = []
    for name in product_names + rng.sample(
        product_names, min(len(product_names), rng.randrange(2))
    ):
        line = {
            **order_fields,
            **_sample_values(rng, _LINE_VALUES),
            "product_name": name,
        }
        if rng.random() < 0.1:
            line |= _sample_values(rng, _ORDER_VALUES)
        if is_invalid_batch and rng.random() < 0.15:
            line[rng.choice(["order_date", "product_name"])] = None
        lines += [line] * rng.choice([1, 1, 1, 2])
    return lines


def _generate_transactions(rng: random.Random) -> list[dict]:
    lines = []
    for batch_idx, load_date in enumerate(LOAD_DATES):
        resent_order_ids = {rng.choice(lines)["order_id"] for _ in range(8) if lines}
        lines += [
            {
                **line,
                "load_date": load_date,
                "payment_method": line["payment_method"] or rng.choice(["", None]),
            }
            for line in lines
            if line["order_id"] in resent_order_ids
            and line["load_date"] != INVALID_LOAD_DATE
        ]
        for order_id in [
            None,
            -1,
            *range(2**33 + 30 * batch_idx, 2**33 + 30 * batch_idx + 40),
        ]:
            lines += _generate_order_lines(rng, order_id, load_date)
        # Add a province that has no branch until the last batch.
        location = {
            "province": "Isle",
            "district": "One",
            "branch": "Isle – E" if load_date == LOAD_DATES[-1] else None,
        }
        lines += [line | location for line in _generate_order_lines(rng, 7, load_date)]
    return lines


def _generate_export_row(rng: random.Random, line: dict) -> dict:
    order_date = line["order_date"]
    row = {
        **line,
        **_sample_values(rng, _EXPORT_VALUES),
        "order_time": order_date and datetime.combine(order_date, time(23, 59, 59)),
    }
    if rng.random() < 0.25:
        row["product_name"] = rng.choice(_EXPORT_NAMES)
    if rng.random() < 0.1:
        row["customer_email"] = rng.choice(_EXPORT_EMAILS)
    return row


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    lines = _generate_transactions(rng)

    def generate_child_rows(values: list) -> list[tuple]:
        return [
            (2**33 + rng.randrange(150), rng.choice(values), rng.choice(LOAD_DATES))
            for _ in range(150)
        ]

    return {
        "bronze_transactions": lines,
        "bronze_gifts": generate_child_rows(
            ["mini", " mini ", "Mini", "gamma soap", 'a "b", c', "\t", " ", ""]
        ),
        "bronze_shipping": generate_child_rows([0, 15, 30, -1]),
        "order_export": [_generate_export_row(rng, line) for line in lines],
        "stored_customers": [
            (40, "c1@shop.example", "An"),
            (3, "c2@shop.example", ""),
            (17, "c3@shop.example", None),
            (9, " c4@shop.example", "Padded"),
            (8, "gone@shop.example", "Gone"),
        ],
        "product_taxonomy": [
            (1, "Gamma  Soap", "Body", "Bath"),
            (5, " gamma\u00a0soap", "Body", "Wash"),
            (2, "ALPHA face cream day", "Care", "Face"),
            (3, "SỮA RỬA MẶT DỊU", "Care", "Cleansing"),
            (4, "beta lip tint", "Colour", "Lips"),
            (6, "ab", "Care", "Face"),
        ],
        "channel_keywords": [
            (2, "pin", "pin"),
            (1, "pinboard", "board"),
            (3, "search", "search"),
            (4, "lone.", "lone"),
        ],
        "channel_groups": [
            ("none", "Direct"),
            ("other", "Affiliate"),
            ("board", "Social"),
            ("search", "Search"),
        ],
        "declared_sources": [("Direct", "Direct"), ("Partner", "Affiliate")],
    }
