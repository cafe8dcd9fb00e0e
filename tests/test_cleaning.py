import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    count_label,
    money_label,
    normalize_header,
    normalize_header_name,
    null_tokens,
    parse_date,
    parse_measure,
    round_money,
    year_month,
)
from tillroll.functions.cleaning import round_ratio
from tillroll.sources.sales_csv import HeaderCollisionError, normalize_columns


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_header_names():
    assert normalize_header_name(" Order ID ") == "order_id"
    assert normalize_header_name("Sub-Category") == "sub_category"
    assert normalize_header_name("Country/Region") == "country_region"
    assert normalize_header_name("A - B") == "a___b"
    assert normalize_header_name("Sales ($)") == "sales_($)"


def test_header_column_expression_matches_python(spark):
    names = [" Order ID ", "Sub-Category", "Country/Region", "A - B", "Sales ($)", "QTY", '" segment"']
    assert one_column(spark, names, normalize_header) == [normalize_header_name(n) for n in names]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([("1", "2")], "`Order ID` string, `Order-ID` string")
    with pytest.raises(HeaderCollisionError, match="order_id"):
        normalize_columns(df)


def test_dates(spark):
    d = datetime.date(2021, 1, 5)
    assert one_column(spark, ["1/5/2021", "01/05/2021", "2021-01-05", "  1/5/2021 "], parse_date) == [d] * 4
    assert one_column(spark, ["2/30/2021", "13/1/2021", "bad", None, "1/5/21", "TBD", "2021-1-5"], parse_date) == [None] * 7


def test_measures(spark):
    got = one_column(spark, ["1e2", " 5 ", "2.5", "0.00005", "-3.25", ".5"], parse_measure)
    assert got == [Decimal("100"), Decimal("5"), Decimal("2.5"), Decimal("0.0001"), Decimal("-3.25"), Decimal("0.5")]
    junk = ["1,200.50", "$5", "NaN", "inf", "1d", None, "oops", "-", "123456789012345.1"]
    assert one_column(spark, junk, parse_measure) == [Decimal(0)] * len(junk)


def test_na_tokens(spark):
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
              "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    assert one_column(spark, tokens, null_tokens) == [None] * len(tokens)
    kept = [" NA", "na", "Null ", "West", "Zoé"]
    assert one_column(spark, kept, null_tokens) == kept


def test_year_month_of_missing_date_is_nat(spark):
    got = one_column(spark, [datetime.date(2021, 3, 9), None], year_month, "date")
    assert got == ["2021-03", "NaT"]


def test_money_rounds_half_up(spark):
    got = one_column(spark, [Decimal("2.345"), Decimal("-2.345"), Decimal("2.344")], round_money, "decimal(18,4)")
    assert got == [2.35, -2.35, 2.34]


def test_labels_round_ties_to_even(spark):
    assert one_column(spark, [2.5, 3.5, -1234.5, 1234567.0], money_label, "double") == ["$2", "$4", "$-1,234", "$1,234,567"]
    assert one_column(spark, [5, 1234], count_label, "bigint") == ["5", "1,234"]


def test_iso_date_text(spark):
    from tillroll.functions import iso_date
    assert one_column(spark, [datetime.date(2021, 1, 5), None], iso_date, "date") == ["2021-01-05", None]


def test_calendar_columns(spark):
    from tillroll.operators.fact import add_calendar
    df = spark.createDataFrame([(datetime.date(2021, 1, 5),), (None,)], "order_date date")
    assert [tuple(r) for r in add_calendar(df).collect()] == [(datetime.date(2021, 1, 5), 2021, 1, "2021-01"),
                                                              (None, None, None, "NaT")]


def test_a_ratio_is_rounded_once(spark):
    cases = [("0.4999", "10000", 0.0), ("-0.5", "100", -0.01), ("1", "3", 0.33), ("5", "0", None), (None, "1", None)]
    rows = spark.createDataFrame(cases, "part string, whole string, want double")
    ratio = round_ratio(F.col("part").cast("decimal(18,4)"), F.col("whole").cast("decimal(18,4)"))
    for got, want in rows.select(ratio, "want").collect():
        assert got == want
