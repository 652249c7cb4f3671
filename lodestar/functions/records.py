"""Column predicates and extractors for business, review and user records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s: space, TAB, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"


def finite(value: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )


def valid_review(business_id: str | None = "business_id", user_id: str | None = None) -> Column:
    """A review row counts when its ids are present and its stars are finite."""
    cond = finite(F.col("stars"))
    if business_id:
        cond = cond & F.col(business_id).isNotNull()
    if user_id:
        cond = cond & F.col(user_id).isNotNull()
    return cond


def no_nulls(*columns: str) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def zip_code(address: Column) -> Column:
    """The ZIP code ending an address (five ASCII digits), else null.

    ZIP+4, a trailing blank or no ZIP give null; leading zeros are kept.
    """
    tail = F.substring(address, -5, 5)
    return F.when(tail.rlike(r"^[0-9]{5}\z"), tail)


def state_code(address: Column) -> Column:
    """The first two capital letters between white space and a five-digit ZIP."""
    code = F.regexp_extract(address, _WS + "([A-Z]{2})" + _WS + "+[0-9]{5}", 1)
    return F.when(code != "", code)


def _quoted(text: str) -> str:
    """Text as a Java pattern that matches exactly it."""
    return "".join("\\" + c if c.isascii() and not c.isalnum() else c for c in text)


def has_state(address: Column, state: str) -> Column:
    """Address holds white space, ``state``, white space, then five digits."""
    return address.rlike(_WS + _quoted(state) + _WS + "+[0-9]{5}")


def palo_alto_like(address: Column) -> Column:
    """Lower-cased address has a word character directly before 'palo', spaces, 'alto'."""
    return F.lower(address).rlike("[A-Za-z0-9_]palo" + _WS + "*alto")


def equals_ignore_case(value: Column, other: str) -> Column:
    """Whole-value comparison ignoring the case of each character; null never matches.

    Characters match by Unicode case folding one by one, so final and inner
    sigma are equal while sharp s differs from a double s.
    """
    return value.rlike(r"(?iu)\A" + _quoted(other) + r"\z")
