"""Display labels for headline numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(c: str | Column) -> Column:
    """$ and the whole amount with comma separators, ties to even: 1234.5 gives $1,234."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.format_number(c, 0))


def count_label(c: str | Column) -> Column:
    """A whole number with comma separators."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, 0)
