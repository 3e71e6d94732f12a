"""Small versions of all input tables, with mostly edge-case values and some skewed keys.

All data is synthetic, including the deliberately corrupted text. Only primary keys, record
numbers, message ids and timestamps are guaranteed to be valid.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from loanloom.schema import (
    APPLICANT_SCHEMA,
    CALENDAR,
    CUSTOMERS,
    FEED_SCHEMA,
    LOANS,
    PAYMENTS,
    STAR_SCHEMA_TABLES,
)
from tests.support import make_arrow_table

NOTICE_SCHEMA = "notice_id bigint, loan_id bigint, installment_no int, notice_type string, delay_days int"

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
CUSTOMER_IDS = [*range(-3, 76), LONG_MAX]
LOAN_IDS = [*range(-3, 235), LONG_MAX, -LONG_MAX - 1]
DATES = [date(2020, 11, 1) + timedelta(days=30 * step) for step in range(60)]
DATES += [date(2021, 1, 31), date(2024, 2, 29), date(2025, 5, 31), date(2025, 6, 1)]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#7",
    "日本😀",
    None,
]
REGIONS = [
    "North",
    "NORTH",
    "Nórth",
    "No\N{COMBINING ACUTE ACCENT}rth",
    "North ",
    "Unknown",
    None,
]
INCOME_BANDS = ["<25k", "25k-50k", "100k+", "50K-75K", "Unknown", "", None]
EMPLOYMENT_TYPES = [
    "Salaried",
    "Unemployed",
    "Self-Employed",
    "self-employed",
    "ｶﾌｪ",
    "😀",
    None,
]
LOAN_TYPES = ["Auto", "Auto", "auto", "Autó", "Home", *EDGE_CASE_STRINGS]
LOAN_STATUSES = (
    ["ACTIVE"] * 4 + ["DEFAULTED"] * 3 + [" defaulted ", "DEFAULTED ", "DEFAULTED\t"]
)
PAYMENT_STATUSES = [
    "PAID",
    "PAID",
    "LATE",
    "DEFAULTED",
    " defaulted",
    "paid  ",
    "PAID\t",
    "",
    None,
]
PRINCIPALS = [
    "1200",
    "1000.5",
    "0.3",
    "0.01",
    "25000.1",
    "999999999999.99",
    "0",
    "-1250.06",
    None,
]
AMOUNTS = ["100", "100", "100", "83.38", "0", "0.01", "-35", "9999999999.99", None]
RATES = ["5.5", "15", "15.01", "999.99", "-1", None]
TERMS = [12, 12, 36, 60, 4, 1, 0, -12, INT_MAX, None]
AGES = [0, 21, 27, 28, 60, -5, None]
INCOMES = ["0", "24999.99", "50000", "81234.56", "9999999999.99", None]
DELAYS = [0, 0, 0, 0, None, 1, 29, 30, 59, 60, 89, 90, -1, INT_MAX, -INT_MAX - 1]

MISSING_VALUES = [None, "", "n/a", "N/A", "NA", "None", "NULL", "null", "NaN", "nan"]
MALFORMED_NUMBERS = [
    "1e3",
    "$80",
    "1,250",
    ".5",
    "5.",
    "\t7",
    "7\n",
    "٣",
    "--1",
    " NA",
    " ",
    "9" * 50,
]
MALFORMED_DATES = [
    "2021-02-30",
    "2021-1-5",
    " 2021-01-31",
    "0999-12-31",
    "2022-03",
    "2021-01-31\n",
]
MALFORMED_MONTHS = [
    "Dec-2011",
    " Mar-10",
    "Sept-10",
    "Abc-10",
    "Dec-11\n",
    "00-00",
    "ſep-10",
]
MONTHS = [
    "Dec-11",
    "mar-12",
    "JUN-15",
    "Oct-15",
    "Nov-15",
    "Dec-15",
    "Jan-16",
    "Jan-68",
    "Jan-69",
]
TAPE_STATUSES = [
    "Charged Off",
    "Default",
    "Current",
    "In Grace Period",
    "Late (16-30 days)",
]

# Maps each tape column to (parseable values, missing or malformed values).
TAPE_VALUES = {
    "description": (["plain"], [*EDGE_CASE_STRINGS, 'long, "quoted"\n' * 3000]),
    "id": (
        [*range(1, 200), " 12.0 ", "+7", "-4", "007", LONG_MAX],
        ["1.5", *MALFORMED_NUMBERS, *MISSING_VALUES],
    ),
    "member_id": (
        [5] * 20 + [*range(1, 30), "5.00", *MISSING_VALUES],
        [LONG_MAX + 1, *MALFORMED_NUMBERS],
    ),
    "loan_amnt": (
        ["3600", " 1000.005", "0.18", "0.54", "-0.9", "0", "999999999999.994"],
        ["999999999999.995", *MALFORMED_NUMBERS, *MISSING_VALUES],
    ),
    "term": (
        [" 36 months", "60", "t 3 (2)", "0", "-1", INT_MAX],
        [INT_MAX + 1, "few", *MISSING_VALUES],
    ),
    "int_rate": (
        ["10.65%", " 7.555 % ", "%9%", *MISSING_VALUES],
        ["%", "1200%", "9,5%"],
    ),
    "installment": (
        ["117.275", "0", "-1", "0.004"],
        ["99999999999", *MALFORMED_NUMBERS, *MISSING_VALUES],
    ),
    "issue_d": (MONTHS, MALFORMED_MONTHS + MISSING_VALUES),
    "loan_status": (
        [*TAPE_STATUSES, "Late (31-120 days)"],
        ["charged off", "Default ", *MISSING_VALUES],
    ),
    "purpose": (
        ["car", "car", "Car", *EDGE_CASE_STRINGS],
        ["x" * 500, *MISSING_VALUES],
    ),
    "annual_inc": (
        ["24999.994", "24999.995", "50000", "75000", "100000", "-3"],
        MALFORMED_NUMBERS,
    ),
    "emp_length": (["3 years", "< 1 year", "none"], MISSING_VALUES),
    "addr_state": (["CA", "DC", "NY", "OH"], ["ca", "NY ", "PR", *MISSING_VALUES]),
    "last_pymnt_d": (MONTHS, MALFORMED_MONTHS + MISSING_VALUES),
    "total_pymnt": (["469.12", "0", "0.01", "-3"], MALFORMED_NUMBERS + MISSING_VALUES),
}

Tables = dict[str, tuple[str, list[Sequence]]]


def write_tables(folder: Path, tables: Tables) -> str:
    """Write each table, given as (schema, rows), to one Parquet file and return the folder path."""
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, rows),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def make_empty_tables() -> Tables:
    """Return all input tables with their schemas and no rows."""
    return {name: (schema, []) for name, (schema, _) in make_edge_case_tables().items()}


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Generate all input tables with edge-case values and skewed keys.

    One customer has about a third of the loans, and one loan about a third of the payments.
    """
    rng = random.Random(seed)

    def generate_rows(keys: Sequence, *columns: Sequence | Callable) -> list[Sequence]:
        return [
            [key, *(c() if callable(c) else rng.choice(c) for c in columns)]
            for key in keys
        ]

    def make_skewed_sampler(keys: Sequence) -> Callable:
        return lambda: (
            1 if rng.random() < 1 / 3 else rng.choice([*keys, None, None, 9999])
        )

    def add_duplicates(rows: list[Sequence]) -> list[Sequence]:
        all_rows = rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)
        return rng.sample(all_rows, len(all_rows))

    def maybe_corrupt(value: object) -> object:
        corrupt_values = [
            *MALFORMED_NUMBERS,
            *MALFORMED_DATES,
            *EDGE_CASE_STRINGS,
            "😀" * 20,
            "1000-01-01",
            f" {value}.0 ",
            1,
        ]
        return rng.choice(corrupt_values) if rng.random() < 0.03 else value

    def make_tape_sampler(valid_values: Sequence, invalid_values: Sequence) -> Callable:
        return lambda: rng.choice(
            invalid_values if rng.random() < 0.08 else valid_values
        )

    dates = [*DATES, date(1900, 1, 1), date(2999, 12, 31), None, None]
    payment_columns = (
        make_skewed_sampler(LOAN_IDS),
        dates,
        dates,
        AMOUNTS,
        AMOUNTS,
        DELAYS,
        PAYMENT_STATUSES,
    )
    loan_columns = (LOAN_TYPES, PRINCIPALS, RATES, TERMS)
    borrower_columns = (AGES, INCOMES, INCOME_BANDS, EMPLOYMENT_TYPES, REGIONS)
    timestamps = [
        "2025-06-02 00:00:00",
        "2025-06-02 23:59:59.999999",
        "2025-07-31 12:00:00",
    ]
    calendar_columns = (
        [1, None],
        [1],
        ["Jan"],
        [1],
        [2021],
        ["FY2021-Q1", "FY2022-Q3", "", None],
    )
    star_rows = {
        CUSTOMERS: generate_rows(CUSTOMER_IDS, *borrower_columns, dates),
        LOANS: generate_rows(
            LOAN_IDS,
            make_skewed_sampler(CUSTOMER_IDS),
            *loan_columns,
            dates,
            [*LOAN_STATUSES, "", None],
        ),
        CALENDAR: generate_rows(DATES[3:], *calendar_columns),
        PAYMENTS: generate_rows(rng.sample(range(4000), 4000), *payment_columns),
    }
    notices = generate_rows(
        range(1500),
        make_skewed_sampler(LOAN_IDS),
        [*range(-1, 14), INT_MAX, None],
        ["DELAY"] * 6 + [" delay ", "DEFAULT", "default", "DEFAULT\t", None],
        [5, 40, 400, 0, -3, None],
    )
    tape = generate_rows(
        rng.sample(range(-(10**15), 10**15), 900),
        ["first.csv", "second file.csv", "third.csv"],
        *[make_tape_sampler(*values) for values in TAPE_VALUES.values()],
    )
    tape_fields = ", ".join(f"{name} string" for name in ("source_file", *TAPE_VALUES))
    feed = generate_rows(
        range(700), timestamps, make_skewed_sampler(range(3850, 4150)), *payment_columns
    )
    feed += [
        [700 + n, timestamps[0], *payment]
        for n, payment in enumerate(star_rows[PAYMENTS][:30])
    ]
    applications = generate_rows(
        range(120),
        timestamps,
        *loan_columns,
        AGES,
        INCOMES,
        INCOME_BANDS,
        [*EMPLOYMENT_TYPES, "New"],
        REGIONS,
    )

    tables = {
        "loan_tape": (f"record_no bigint, {tape_fields}", tape),
        "payment_feed": (FEED_SCHEMA, add_duplicates(feed)),
        "servicing_notices": (NOTICE_SCHEMA, add_duplicates(notices)),
        "applicants": (APPLICANT_SCHEMA, add_duplicates(applications)),
    }
    for star_table in STAR_SCHEMA_TABLES:
        raw_rows = [
            [maybe_corrupt(value) for value in row]
            for row in add_duplicates(star_rows[star_table])
        ]
        raw_schema = ", ".join(f"{name} string" for name in star_table.columns)
        tables[star_table.name] = (star_table.schema, star_rows[star_table])
        tables[star_table.raw_name] = (raw_schema, raw_rows)
    return tables
