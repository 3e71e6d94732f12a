"""Test edge cases of column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.functions import labels, parsing
from loanloom.functions.arithmetic import level_installment, safe_ratio
from loanloom.functions.columns import translate
from loanloom.functions.dates import calendar_months_between
from tests.support import make_df


def evaluate(expression, schema, values):
    return [row[0] for row in make_df(schema, values).select(expression).collect()]


def assert_maps(column_fn, input_type, expected: dict):
    results = evaluate(
        column_fn(F.col("x")), f"x {input_type}", [(value,) for value in expected]
    )
    assert dict(zip(expected, results)) == expected


def exact_ratio(numerator: int, denominator: int) -> Decimal | None:
    if denominator == 0:
        return None
    scaled = Fraction(numerator, denominator) * 10_000
    return Decimal(int(scaled + Fraction(1 if scaled > 0 else -1, 2))).scaleb(-4)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-(10**19), 10**19), st.integers(-(10**23), 10**23)))
)
def test_safe_ratio_matches_exact_quotient_rounded_half_away_from_zero(cents):
    just_below_tie = (12345 * 10**18 - 1, 10**23)
    cents = [*cents, (57, 800), (-1, 32), (5, 0), just_below_tie]
    amounts = [[Decimal(operand).scaleb(-2) for operand in pair] for pair in cents]
    results = evaluate(
        safe_ratio("a", "b"), "a decimal(24,2), b decimal(24,2)", amounts
    )
    assert results == [exact_ratio(*pair) for pair in cents]


def test_level_installment_rounds_half_cents_to_even():
    loans = [
        ("0.30", 12),
        ("0.42", 12),
        ("-0.30", 12),
        ("1000", 12),
        ("1000", 0),
        (None, 12),
    ]
    results = evaluate(level_installment("a", "n"), "a decimal(14,2), n int", loans)
    assert list(map(str, results)) == ["0.02", "0.04", "-0.02", "83.33", "None", "None"]


def test_calendar_months_between_ignores_day_of_month():
    pairs = [
        ("2021-01-31", end_date)
        for end_date in ("2021-02-01", "2021-01-01", "2020-12-31")
    ]
    assert evaluate(calendar_months_between("a", "b"), "a date, b date", pairs) == [
        1,
        0,
        -1,
    ]


@pytest.mark.parametrize(
    ("declared_type", "readable", "unreadable"),
    [
        (
            "int",
            {"36": 36, " +036.00 ": 36, "-2147483648": -(2**31)},
            ["36.5", "36.", "1e3", "2147483648", "\t36", "36\n", "٣", " "],
        ),
        (
            "decimal(5,2)",
            {
                " 1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999.994": Decimal("999.99"),
            },
            ["999.995", ".5", "NaN", "$80", "1,5"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "1000-01-01": date(1000, 1, 1)},
            ["2023-02-29", "2024-2-9", "2024-02", "0999-01-01", "2024-02-29 "],
        ),
        ("varchar(2)", {"😀😀": "😀😀", " ": " "}, ["ab "]),
    ],
)
def test_declared_types_are_parsed_strictly(declared_type, readable, unreadable):
    parse = partial(parsing.read_declared, declared_type=declared_type)
    assert_maps(parse, "string", readable | dict.fromkeys([*unreadable, "", None]))


def test_two_digit_years_pivot_at_69():
    valid = {
        "Dec-68": date(2068, 12, 1),
        "JAN-69": date(1969, 1, 1),
        "may-00": date(2000, 5, 1),
    }
    invalid = dict.fromkeys(["Dec-2011", "Sept-10", " Mar-10", "Abc-10", "Dec-1", None])
    assert_maps(parsing.read_short_month, "string", valid | invalid)


def test_term_is_parsed_from_first_digit_sequence():
    expected = {
        " 36 months": 36,
        "term 60 (2 skips)": 60,
        "-5": 5,
        "months": None,
        "9" * 11: None,
    }
    assert_maps(parsing.read_first_integer, "string", expected)


def test_income_band_lower_bounds_are_inclusive():
    expected = {
        "24999.99": "<25k",
        "25000": "25k-50k",
        "50000": "50k-75k",
        "99999.99": "75k-100k",
        "100000": "100k+",
        None: "Unknown",
    }
    assert_maps(labels.income_band, "decimal(12,2)", expected)


def test_days_past_due_buckets():
    bucket_days = [(None, 0), (1, 29), (30, 59), (60, 89), (90, -1)]
    expected = {
        day: bucket
        for bucket, days in zip(labels.DPD_BUCKETS, bucket_days)
        for day in days
    }
    assert_maps(labels.dpd_bucket, "int", expected)


def test_census_regions_cover_exactly_fifty_states_and_dc():
    assert (
        len(
            {code for codes in labels.CENSUS_REGIONS.values() for code in codes.split()}
        )
        == 51
    )
    expected = {"VT": "Northeast", "OH": "Midwest", "DC": "South", "HI": "West"}
    unknown = dict.fromkeys(["ca", "NY ", "PR", None], "Unknown")
    assert_maps(labels.census_region, "string", expected | unknown)


def test_translate_matches_keys_exactly_in_large_mapping():
    mapping = {f"é😀{number}": number for number in range(500)} | {"": -1}
    unmapped = dict.fromkeys(["é😀500", "É😀1", " ", None])
    assert_maps(
        partial(translate, values=mapping, value_type="int"),
        "string",
        mapping | unmapped,
    )
