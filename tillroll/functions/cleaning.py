"""Cleaning rules for raw order text, as built-in Spark column expressions.

Nothing here calls Python per row: every rule is a JVM expression that stays
inside whole-stage code generation, so cleaning a billion lines costs one
narrow pass with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing": the empty string and the not-available
# spellings that spreadsheet and pandas CSV exports write.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

DATE_COLUMNS = ("order_date", "ship_date")
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit")

# Exact money type of the fact: four decimal places keep sums deterministic
# whatever the partitioning, unlike floating-point sums.
MONEY = "decimal(18,4)"

# Month-first dates (one or two digit month and day, four digit year), then ISO dates.
MONTH_FIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain or exponent decimal number, optionally signed.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Header characters replaced one for one by an underscore.
HEADER_SEPARATORS = r"[\s\-/]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """The text, or NULL when it is exactly one of NA_TOKENS."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_date(c: str | Column) -> Column:
    """Trimmed text read as M/d/yyyy, else yyyy-MM-dd; anything else is NULL.

    Impossible dates (2/30/2022, 13/1/2021) are NULL rather than an error.
    """
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(MONTH_FIRST_TEXT), F.try_to_date(t, "M/d/yyyy")),
        F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd")),
    )


def is_usable_date_text(c: str | Column) -> Column:
    """True when parse_date gives a date."""
    return parse_date(c).isNotNull()


def _measure_or_null(c: str | Column) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(MONEY))


def parse_measure(c: str | Column) -> Column:
    """Trimmed decimal text as decimal(18,4), rounded half-up; anything else is 0.

    Tokens, NULL, currency signs, thousands commas, NaN, inf and values too
    large for the type all become 0.
    """
    return F.coalesce(_measure_or_null(c), F.lit(0).cast(MONEY))


def is_usable_measure_text(c: str | Column) -> Column:
    """True when parse_measure reads a number rather than filling 0."""
    return _measure_or_null(c).isNotNull()


def year_month(order_date: str | Column) -> Column:
    """yyyy-MM of the date, or the text NaT when it is NULL (sorts after every month)."""
    return F.coalesce(F.date_format(_col(order_date), "yyyy-MM"), F.lit("NaT"))


def iso_date(c: str | Column) -> Column:
    """A date rendered as yyyy-MM-dd text; NULL stays NULL (for text exports)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_money(c: str | Column) -> Column:
    """Exact decimal rounded half-up to cents, returned as double."""
    return F.round(_col(c), 2).cast("double")


def round_ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` of two exact numbers, rounded half-up to 2 places once, as double; NULL when ``whole`` is 0.

    A decimal division keeps few places and would round before the final
    rounding, so hundredths are counted in whole numbers.
    """
    part, whole = (_col(c).cast("decimal(30,4)") for c in (part, whole))
    size = F.nullif(F.abs(whole), F.lit(0))
    hundredths = F.call_function("div", F.abs(part) * 200 + size, size * 2)
    return F.signum(part) * F.signum(whole) * hundredths / 100.0


def normalize_header(c: str | Column) -> Column:
    """Header text as a column name: strip, lower-case, each space, - or / to _."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(stripped), HEADER_SEPARATORS, "_")


def normalize_header_name(name: str) -> str:
    """normalize_header for a Python string, used to rename DataFrame columns."""
    return re.sub(HEADER_SEPARATORS, "_", name.strip(" \t\n\r\f\v").lower())
