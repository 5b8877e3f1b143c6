"""Edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, signum, year

from tests.support import make_df
from tillstone.functions.columns import fingerprint, assign_tier
from tillstone.functions.dates import in_year, strict_date_sql
from tillstone.functions.money import compare_to_mean, to_decimal, rounded_mean, shown
from tillstone.functions.text import distinct_words, normalize_text


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_amounts_round_half_away_from_zero_and_are_null_if_unrepresentable(spark):
    amounts = [1.005, -1.005, 0.00495, math.nan, math.inf, 1e14, None]
    values = evaluate(spark, "x double", zip(amounts), shown(to_decimal(col("x"))))
    assert values == [1.01, -1.01, 0.01, None, None, None, None]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999999.9999", 10**10, "0.00"),
        ("7", 3, "2.33"),
    ],
)
def test_mean_is_rounded_only_once(spark, total, count, mean):
    expression = rounded_mean(col("total"), col("n"))
    rows = [(Decimal(total), count)]
    assert evaluate(spark, "total decimal(28,4), n bigint", rows, expression) == [
        Decimal(mean)
    ]


def test_compare_to_mean_preserves_precision_for_large_totals(spark):
    totals = ["999999999999.9999", "1000000000000", "1000000000000.0001"]
    rows = [(Decimal(1), Decimal(total), 10**12) for total in totals]
    sign = signum(compare_to_mean(col("x"), col("total"), col("n")))
    schema = "x decimal(27,2), total decimal(38,4), n bigint"
    assert evaluate(spark, schema, rows, sign) == [1, 0, -1]


def test_in_year_matches_builtin_year_function(spark):
    dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        None,
    ]
    actual = evaluate(spark, "d date", zip(dates), in_year(col("d"), 2024))
    assert actual == evaluate(spark, "d date", zip(dates), year("d") == 2024)
    assert actual == [False, True, True, False, None]


def test_strict_date_parses_only_valid_full_iso_dates(spark):
    valid = ["2024-02-29", "1000-01-01", "9999-12-31"]
    invalid = [
        "2025-02-29",
        "2025",
        "2025-7-1",
        " 2025-07-01",
        "2025-07-01\n",
        "0999-01-01",
        "",
    ]
    values = evaluate(
        spark, "t string", zip(valid + invalid), expr(strict_date_sql("t"))
    )
    assert values == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_middle_tier_bounds_are_inclusive(spark):
    prices = zip([999.99, 1000.0, 3000.0, 3000.01])
    assert evaluate(
        spark, "x double", prices, assign_tier(col("x"), 1000, 3000, "LMH")
    ) == list("LMMH")


def test_fingerprint_is_consistent_with_row_equality(spark):
    noon = datetime(2024, 1, 1, 12)
    rows = [
        ("a", None, 0.0, noon),
        ("a", None, -0.0, noon),
        (None, "a", 0.0, noon),
        ("a", "", 0.0, noon),
        ("", "a", 0.0, noon),
        ("a", None, None, noon),
        ("a", None, math.nan, noon),
        ("a", None, math.nan, noon),
        ("a", None, 0.0, noon.replace(microsecond=1)),
    ]
    df = make_df(spark, "a string, b string, x double, t timestamp_ntz", rows)
    assert (
        df.select(fingerprint(df.schema)).distinct().count()
        == df.distinct().count()
        == 7
    )


def test_distinct_words_tokenizes_unicode_text(spark):
    words = distinct_words(normalize_text(col("t")))
    assert evaluate(spark, "t string", [(" Écru, écru-Шарф 2 ",)], words) == [
        ["écru", "шарф", "2"]
    ]
