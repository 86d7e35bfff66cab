"""Business rules for order rows: line types, test accounts and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketworks.functions.numbers import to_money
from basketworks.functions.text import PLACEHOLDER, is_placeholder, strip_whitespace

# Matches the bracketed tags that mark a product name as a gift (case-insensitive).
GIFT_TAG_PATTERN = r"(?iu)\[(quà tặng|gift|quà tặng không bán)\]"
# Matches the email addresses of the shop's test accounts (case-insensitive).
TEST_ACCOUNT_PATTERN = r"(?iu)^test|@test\."
# The status of a cancelled order, and the longer labels for cancelled and returned orders.
CANCELLED_STATUS = "Hủy"
WITHDRAWN_STATUSES = ("Đã hủy", "Hoàn hàng")


def is_shipping(product_name: Column) -> Column:
    """Return whether an export row is a shipping charge. Never null."""
    return product_name.eqNullSafe(PLACEHOLDER)


def is_gift(product_name: Column) -> Column:
    """Return whether an export row is a gift. Never null."""
    return product_name.isNotNull() & product_name.rlike(GIFT_TAG_PATTERN)


def without_gift_tags(product_name: Column) -> Column:
    """Remove gift tags from a product name, then strip leading and trailing whitespace."""
    return strip_whitespace(F.regexp_replace(product_name, GIFT_TAG_PATTERN, ""))


def is_test_account(email: Column) -> Column:
    """Return whether the email address belongs to a test account. Never null."""
    return email.isNotNull() & email.rlike(TEST_ACCOUNT_PATTERN)


def customer_email_or_null(email: Column) -> Column:
    """Return the email address, or null if it is blank or a placeholder."""
    return F.when(~is_placeholder(email), email)


def is_active(status: Column) -> Column:
    """Return whether an order is active: its trimmed status is longer than ``CANCELLED_STATUS``. Never null."""
    return status.isNotNull() & (F.length(F.trim(status)) > len(CANCELLED_STATUS))


def amount_received(status: Column, revenue: Column, discount: Column) -> Column:
    """Return a line's revenue minus its (positive) discount, or 0 if the order is not active."""
    return to_money(F.when(is_active(status), revenue - discount))
