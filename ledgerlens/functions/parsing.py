"""Parsing the raw text fields of a ledger line.

The CSV exports carry dates and amounts as text in several client formats.
These expressions turn them into ``date`` and ``decimal(18,2)`` values, or
null when the text is not a valid value, without raising (ANSI mode stays on
for everything else).

They run once per ledger line, so they use the cheapest built-ins that state
the rule exactly: ``trim`` with a character set and ``translate`` instead of
regular-expression replacement, one anchored ``rlike`` per field to check the
layout, then a strict ``try_to_date`` or ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

# White space removed around fields and search terms.
WHITESPACE = " \t\n\r\f\u000b"

# Accepted date layouts: ISO date, ISO date with a 24-hour time of day (the
# date part is kept), and US month/day/year with one- or two-digit month and
# day and a four-digit year. Year 0000 is not a calendar year.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
US_DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
DATE_LAYOUTS = f"^(?:{ISO_DATE}|{US_DATE})$"

# A finite decimal number: optional sign, digits, optional fraction, optional
# exponent. Anything else (inf, NaN, parentheses, doubled signs, inner spaces)
# is rejected before the cast.
DECIMAL_TEXT = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(WHITESPACE))


def _try_to_date(text: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(fmt))


def parse_ledger_date(raw: Column) -> Column:
    """Parse a raw date field; null when missing, malformed or impossible.

    The layout check admits only the accepted shapes; the strict date parser
    then rejects impossible dates such as 2023-02-30 or month 13.
    """
    text = strip_ws(raw)
    parsed = F.when(text.contains("/"), _try_to_date(text, "M/d/yyyy")).otherwise(
        _try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return F.when(text.rlike(DATE_LAYOUTS), parsed)


def amount_text(raw: Column, strip_currency: bool = True) -> Column:
    """The amount text that is checked and cast: trimmed, separators removed."""
    return F.translate(strip_ws(raw), ",$" if strip_currency else ",", "")


def parse_amount(raw: Column, strip_currency: bool = True) -> Column:
    """Parse a raw amount field to cents, rounding half away from zero.

    With ``strip_currency=False`` a dollar sign makes the amount invalid.
    """
    text = amount_text(raw, strip_currency)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(AMOUNT_TYPE))
