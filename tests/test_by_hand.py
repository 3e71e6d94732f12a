"""Test data quality checks and reports on a small loan book against hand-computed results."""

import pytest

from loanloom.operators import constraints, tape
from loanloom.operators.portfolio import (
    customer_summary,
    fiscal_collections,
    segment_scorecard,
)
from loanloom.operators.staging import stage_customers, stage_loans, stage_payments
from loanloom.plans.exports import export_ledger_from_terms
from loanloom.schema import CALENDAR, CUSTOMERS, LOANS, PAYMENTS
from loanloom.scoring import reports
from loanloom.scoring.features import model_features
from tests.support import make_df, collect_csv_lines

# Synthetic load files with deliberate data quality errors.
LOAD_FILES = {
    CUSTOMERS: "1,36.0,$80,,,,\n1.0,old,,,,,2021-02-30\n,,,,,,",
    LOANS: "10,1,,,,,,\n11,2,,,1000,,,\nx,2,,,,,,",
    CALENDAR: "2021-01-31,,,the month of January,,,",
    PAYMENTS: "1,10,2021-01-31,,,,,\n2,12,2021-02-01,,,,,\n3,,,,,,,",
}


@pytest.fixture(scope="module")
def delivery():
    return {
        table: make_df(", ".join(f"{name} string" for name in table.columns), csv_text)
        for table, csv_text in LOAD_FILES.items()
    }


def test_type_report_counts_invalid_values(delivery):
    assert collect_csv_lines(
        constraints.type_report(delivery).filter("bad_values > 0")
    ) == [
        "raw_customer,age,1,1",
        "raw_customer,income,2,1",
        "raw_customer,signup_date,2,1",
        "raw_date,month_name,0,1",
        "raw_loan,interest_rate,2,1",
        "raw_loan,loan_id,0,1",
    ]


def test_reports_null_and_duplicate_primary_keys(delivery):
    violations = collect_csv_lines(constraints.primary_key_report(delivery))
    assert violations == ["raw_customer,,1", "raw_customer,1,2", "raw_loan,,1"]


def test_reports_orphaned_foreign_keys(delivery):
    violations = collect_csv_lines(constraints.foreign_key_report(delivery))
    assert violations == [
        "loan_customer,2,2",
        "payment_date,2021-02-01,1",
        "payment_loan,12,1",
    ]
