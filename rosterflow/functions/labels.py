"""Map stored codes to dashboard display labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from rosterflow.functions.columns import ColumnOrName, as_column
from rosterflow.functions.text import default_if_blank

# Stored code -> label. Unmapped codes are displayed unchanged.
SUBSCRIPTION_STATUSES = {
    "wc-active": "Active",
    "wc-cancelled": "Cancelled",
    "wc-pending-cancel": "Pending Cancel",
    "wc-on-hold": "On Hold",
}
PAYMENT_PLANS = {"month": "Monthly", "year": "Yearly"}
POINTS_STATUSES = {"added": "Added", "deducted": "Unlocked"}


def _map_code_to_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, code), default_if_blank(code))


def subscription_status_label(status: ColumnOrName) -> Column:
    return _map_code_to_label(status, SUBSCRIPTION_STATUSES)


def payment_plan_label(billing_period: ColumnOrName) -> Column:
    return _map_code_to_label(billing_period, PAYMENT_PLANS)


def points_status_label(status: ColumnOrName) -> Column:
    return _map_code_to_label(status, POINTS_STATUSES)


def login_succeeded(result: ColumnOrName = "login_result") -> Column:
    """Return true if the result is 1. Any other value, including null, is a failure."""
    return as_column(result).eqNullSafe(1)


def login_result_label(result: ColumnOrName) -> Column:
    return when(login_succeeded(result), "Success").otherwise("Failed")


def login_identity(
    result: ColumnOrName, account_email: ColumnOrName, typed_name: ColumnOrName
) -> Column:
    """Return the account email for a successful login, or the entered name for a failed one. Case is preserved."""
    identity = when(login_succeeded(result), as_column(account_email)).otherwise(
        as_column(typed_name)
    )
    return default_if_blank(identity)
