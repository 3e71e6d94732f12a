"""Star schema definitions for the loan portfolio, and schemas for its input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must be primary keys of ``parent``."""

    name: str
    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A star schema table definition. The first column is the primary key.

    ``raw_name`` is the name of the raw, all-string input file before validation. The date, amount
    and status columns are used to compute control totals.
    """

    name: str
    raw_name: str
    types: Mapping[str, str]
    date_column: str
    amount_column: str | None = None
    status_column: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def text_columns(self) -> list[str]:
        return [
            name
            for name, data_type in self.types.items()
            if data_type.startswith("varchar")
        ]

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string, with varchar columns mapped to string."""
        types = {**self.types, **dict.fromkeys(self.text_columns, "string")}
        return ", ".join(f"{name} {spark_type}" for name, spark_type in types.items())


CUSTOMERS = Table(
    "dim_customer",
    "raw_customer",
    {
        "customer_id": "bigint",
        "age": "int",
        "income": "decimal(12,2)",
        "income_band": "varchar(20)",
        "employment_type": "varchar(30)",
        "region": "varchar(30)",
        "signup_date": "date",
    },
    date_column="signup_date",
    amount_column="income",
)

LOANS = Table(
    "dim_loan",
    "raw_loan",
    {
        "loan_id": "bigint",
        "customer_id": "bigint",
        "loan_type": "varchar(30)",
        "loan_amount": "decimal(14,2)",
        "interest_rate": "decimal(5,2)",
        "term_months": "int",
        "origination_date": "date",
        "loan_status": "varchar(20)",
    },
    date_column="origination_date",
    amount_column="loan_amount",
    status_column="loan_status",
    foreign_keys=(ForeignKey("loan_customer", "customer_id", CUSTOMERS),),
)

CALENDAR = Table(
    "dim_date",
    "raw_date",
    {
        "date_key": "date",
        "day_num": "int",
        "month_num": "int",
        "month_name": "varchar(10)",
        "quarter_num": "int",
        "year_num": "int",
        "fiscal_period": "varchar(10)",
    },
    date_column="date_key",
)

PAYMENTS = Table(
    "fact_payments",
    "raw_payments",
    {
        "payment_id": "bigint",
        "loan_id": "bigint",
        "due_date": "date",
        "paid_date": "date",
        "amount_due": "decimal(12,2)",
        "amount_paid": "decimal(12,2)",
        "days_late": "int",
        "status": "varchar(20)",
    },
    date_column="due_date",
    amount_column="amount_due",
    status_column="status",
    foreign_keys=(
        ForeignKey("payment_date", "due_date", CALENDAR),
        ForeignKey("payment_loan", "loan_id", LOANS),
    ),
)

# Listed in load order: parent tables come before the tables that reference them.
STAR_SCHEMA_TABLES = (CUSTOMERS, LOANS, CALENDAR, PAYMENTS)

# Each payment feed message contains the full updated state of one installment.
FEED_SCHEMA = f"message_id bigint, posted_at timestamp_ntz, {PAYMENTS.schema}"

APPLICANT_SCHEMA = (
    "application_id bigint, submitted_at timestamp_ntz, loan_type string, "
    "loan_amount decimal(14,2), interest_rate decimal(5,2), term_months int, age int, "
    "income decimal(12,2), income_band string, employment_type string, region string"
)

# Required loan tape columns. Extra columns are allowed, and column order does not matter.
TAPE_COLUMNS = (
    "id",
    "member_id",
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "issue_d",
    "loan_status",
    "purpose",
    "annual_inc",
    "emp_length",
    "addr_state",
    "last_pymnt_d",
)

# Incrementally ingested tapes must also identify each record's position in the tape history.
NUMBERED_TAPE_COLUMNS = ("record_no", "source_file", *TAPE_COLUMNS)
