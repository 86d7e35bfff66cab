"""Tests for column functions against hand-computed values. The email addresses and URLs are fictional."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from basketworks.functions import dates, numbers, orders, referrals, text
from tests.support import apply_column_function, configured, make_df

TEXT_RULES = {
    text.basket_item: {
        "alpha face cream day": "alpha face cream",
        " two\twords\r\n": "two words",
        "a" + " " * 8 + "b c d": "a b c",
        "a" + " " * 9 + "b c d": "a  b",
        "a b" + " " * 9 + "c": "a b ",
        "no\u00a0break is one word": "no\u00a0break is one",
        " \t": None,
        None: None,
    },
    text.collapse_spaces: {"a" + " " * 17 + "b": "a   b"},
    text.normalized_name: {" SỮA\u00a0\t Rửa\n": "sữa rửa", None: None},
    text.region_of: {
        "North-East – Hub": "North-East",
        "South - Hub - 2": "South",
        "Online": "Online",
        "--": "",
        None: None,
    },
    text.is_placeholder: {
        None: True,
        "  ": True,
        "-- ": True,
        " --": False,
        "M1": False,
    },
    text.trigrams: {"a😀a😀a": ["a😀a", "😀a😀"], "abc": ["abc"], "ab": []},
    orders.is_active: {
        "Hủy": False,
        " Hủy ": False,
        "": False,
        None: False,
        "Không hủy": True,
        "Đã hủy": True,
        "Hu\u0309y": True,
    },
    orders.is_shipping: {"--": True, " --": False, None: False},
    orders.is_gift: {
        "[QUÀ TẶNG] mini": True,
        "mini [gift]": True,
        "[qua tang]": False,
        "gift": False,
        None: False,
    },
    orders.without_gift_tags: {
        "\u00a0[Gift]\ta  b [Quà tặng không bán]\n": "a  b",
        "[gi[gift]ft]": "[gift]",
        "[gift]": "",
    },
    orders.is_test_account: {
        "Tester@shop.example": True,
        "a@TEST.example": True,
        "latest@shop.example": False,
        " test@shop.example": False,
        None: False,
    },
    referrals.referral_origin: {
        "HTTP://u@A.example:80/x y": "http://u@A.example:80/",
        " \thttps://a.exa\nmple?q#r": "https://a.example/",
        "//a.example/x": "://a.example/",
        "http://[::1]/" + "x" * 50_000: "http://[::1]/",
        "a.example/x": None,
        "http:///x": None,
        "http://[bad/": None,
        None: None,
    },
}


@pytest.mark.parametrize("rule", TEXT_RULES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    assert apply_column_function(spark, rule, TEXT_RULES[rule]) == TEXT_RULES[rule]


def test_money_rounds_half_away_from_zero_and_is_zero_on_overflow_or_null(spark):
    expected = {0.125: "0.13", -0.125: "-0.13", 1.005: "1.01", 7.0: "7", 9e15: "9e15"}
    expected |= dict.fromkeys([1e16, math.inf, None], "0")
    actual = apply_column_function(spark, numbers.double_to_money, expected, "double")
    assert actual == {amount: Decimal(money) for amount, money in expected.items()}


def test_ratios_are_exact_for_counts_of_any_size(spark):
    rng = random.Random(0)
    counts = [
        (1, 1, 2_000_000, 1),
        (1, 1, 2_000_001, 1),
        (10**12, 10**12, 2 * 10**15, 10**15),
        (1, 1, 0, 5),
    ]
    for magnitude in range(1, 14):
        counts += [
            tuple(rng.randrange(10**magnitude // 9, 10**magnitude) for _ in "abcd")
            for _ in range(30)
        ]
    df = make_df(spark, "a bigint, b bigint, c bigint, d bigint", counts)
    for a, b, c, d, ratio in df.select(
        "*", numbers.rounded_ratio(["a", "b"], ["c", "d"])
    ).collect():
        millionths = (
            math.floor(Fraction(a * b * 10**6, c * d) + Fraction(1, 2)) if c else None
        )
        assert ratio == (Decimal(millionths).scaleb(-6) if c else None)


def test_weekday_name_is_correct_for_date_skipped_by_session_time_zone(spark):
    df = make_df(spark, "day date", [(date(2011, 12, 30),)])
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert (
            df.select(*dates.calendar_columns(df.day)).first().week_day_name == "Friday"
        )


def test_calendar_columns_and_date_key_round_trip(spark):
    df = make_df(spark, "day date", [(date(2024, 12, 29),)])
    row = df.select(
        *dates.calendar_columns(df.day), dates.date_from_key(dates.date_id("day"))
    ).first()
    assert row == (
        20241229,
        date(2024, 12, 29),
        2024,
        4,
        "Q4",
        12,
        "December",
        29,
        1,
        "Sunday",
        date(2024, 12, 29),
    )
