"""Column expressions: cleaning rules, rounding and display labels."""

from tillroll.functions.cleaning import (
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    MONEY,
    NA_TOKENS,
    is_usable_date_text,
    iso_date,
    is_usable_measure_text,
    normalize_header,
    normalize_header_name,
    null_tokens,
    parse_date,
    parse_measure,
    round_money,
    year_month,
)
from tillroll.functions.labels import count_label, money_label

__all__ = [
    "DATE_COLUMNS",
    "MEASURE_COLUMNS",
    "MONEY",
    "NA_TOKENS",
    "count_label",
    "is_usable_date_text",
    "iso_date",
    "is_usable_measure_text",
    "money_label",
    "normalize_header",
    "normalize_header_name",
    "null_tokens",
    "parse_date",
    "parse_measure",
    "round_money",
    "year_month",
]
