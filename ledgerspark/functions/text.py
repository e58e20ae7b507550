"""Text predicates and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Unicode whitespace.  ``(?U)`` makes ``\S`` follow
# the Unicode definition, so a no-break space or an ideographic space counts
# as blank.
NON_BLANK = r"(?U)\S"


def has_content(text: Column) -> Column:
    """True when text is not NULL and holds a non-whitespace character."""
    return F.coalesce(text.rlike(NON_BLANK), F.lit(False))


def non_empty(text: Column) -> Column:
    """True when text is neither NULL nor '' (a lone blank counts)."""
    return text.isNotNull() & (text != F.lit(""))


def grouped_money(amount: Column, digits: int = 2) -> Column:
    """Amount with comma thousands separators and ``digits`` decimals."""
    return F.format_number(amount, digits)


def rupee_text(amount: Column) -> Column:
    """'₹1,234.50' style money text; NULL for a NULL amount."""
    return F.concat(F.lit("₹"), grouped_money(amount, 2))


def short_float_text(amount: Column) -> Column:
    """A decimal amount as the shortest text that reads back as the same double.

    Amounts carry two decimals, so the shortest form is the decimal without
    trailing zeros, keeping at least one digit after the point
    ('180.00' -> '180.0', '84.07' -> '84.07', '12.50' -> '12.5').
    """
    s = amount.cast("double").cast("string").cast("decimal(38,2)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"0$", ""), r"\.$", ".0")


def none_text(value: Column) -> Column:
    """A value as text, with NULL written 'None'."""
    return F.coalesce(value.cast("string"), F.lit("None"))
