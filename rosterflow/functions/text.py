"""Expressions for cleaning, comparing and parsing the site's string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from rosterflow.functions.columns import ColumnOrName, as_column

# Sentinel strings for missing values. NULL is matched case-sensitively.
BLANK_TEXTS = ("", "NULL")


def default_if_blank(text: ColumnOrName, default: str | None = "") -> Column:
    """Replace null, the empty string and the literal string NULL with `default`."""
    text = as_column(text)
    return when(~text.isin(*BLANK_TEXTS), text).otherwise(lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def first_nonblank(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(null_if_empty, texts))


def normalize_email(email: ColumnOrName) -> Column:
    """Lowercase an email for reports, without trimming. Null becomes an empty string."""
    return empty_if_null(lower(email))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim user-entered text for comparison."""
    return lower(trim(text))


def comparable_email(email: ColumnOrName) -> Column:
    """Return the lowercased, trimmed email, or null if it contains no @."""
    return when(as_column(email).contains("@"), normalize_text(email))


def mail_domain(email: ColumnOrName) -> Column:
    """Return the trimmed text after the last @, or an empty string if there is no @."""
    return when(
        as_column(email).contains("@"), trim(substring_index(email, "@", -1))
    ).otherwise("")


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    return trim(concat_ws(" ", first, last))


def names_overlap(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Check whether both names are non-empty and one contains the other. Never returns null."""
    a, b = as_column(a), as_column(b)
    return coalesce((a != "") & (b != "") & (a.contains(b) | b.contains(a)), lit(False))


def parse_id(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint ID, allowing surrounding spaces. Return null on invalid input or overflow."""
    return when(as_column(text).rlike(r"\A *[0-9]+ *\z"), trim(text).try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount such as 19, 19.5 or -19.00 as an exact decimal. Return null for any other format."""
    text = as_column(text)
    return when(
        text.rlike(r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"), text.try_cast("decimal(18,2)")
    )
