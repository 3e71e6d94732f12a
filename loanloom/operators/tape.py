"""Clean a raw loan tape and derive the customer and loan dimensions from it.

``screen`` parses each record once. ``get_valid_records`` and ``get_rejected_records`` split its
result, so a job that needs both can cache the screened tape instead of parsing the files twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import MONEY
from loanloom.functions.labels import (
    ACTIVE,
    DEFAULTED,
    census_region,
    income_band,
    null_to_unknown,
)
from loanloom.functions.parsing import (
    parse_decimal,
    read_first_integer,
    parse_percent,
    read_short_month,
    parse_integer,
)
from loanloom.operators.frames import first_per_key, last_per_key
from loanloom.schema import CUSTOMERS, TAPE_COLUMNS
from loanloom.sources.csv_files import (
    RAGGED_LINE_COLUMN,
    WRONG_FIELD_COUNT,
    ragged_line,
    require_columns,
    fail_on_ragged_lines,
)

# Source tokens treated as null. Matching is exact, so 'none' and ' NA' are kept as text.
MISSING_TOKENS = ("", "n/a", "N/A", "NA", "None", "NULL", "null", "NaN", "nan")

# Tape statuses that indicate a defaulted loan. Matching is exact.
DEFAULT_STATUSES = ("Charged Off", "Default")

# Reported as the invalid field when a line's field count differs from the header's.
WHOLE_LINE_MARKER = "(line)"
# The quarantine table stores each record as JSON to tolerate changes to the tape schema.
REJECT_SCHEMA = (
    "record_no bigint, source_file string, column_name string, reason string, raw_value string, "
    "record string"
)
CUSTOMER_RECORD_SCHEMA = f"{CUSTOMERS.schema}, loan_id bigint, record_no bigint"


def select_required_fields(
    tape: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Select ``record_no`` and the required columns as strings, with missing values as null.

    A ragged line fails the job because its fields cannot be reliably mapped to columns.
    """
    require_columns(tape.columns, TAPE_COLUMNS, "The loan tape")
    fields = [
        _null_if_missing(name, missing_tokens).alias(name) for name in TAPE_COLUMNS
    ]
    return fail_on_ragged_lines(tape).select("record_no", *fields)


def screen(tape: DataFrame, extra_amounts: Sequence[str] = ()) -> DataFrame:
    """Parse and validate each record, reporting its first invalid field in ``faulty_field``.

    Invalid records also retain the raw ``record``. ``extra_amounts`` lists additional tape
    columns to parse as monetary amounts.
    """
    require_columns(tape.columns, [*TAPE_COLUMNS, *extra_amounts], "The loan tape")
    is_default = tape["loan_status"].isin(*DEFAULT_STATUSES)
    # Missing-value tokens already parse to null as numbers or months, so only text is checked.
    parsed_exprs = {
        "id": parse_integer(tape["id"], "bigint"),
        # Fall back to the loan id when the borrower id is missing.
        "member_id": parse_integer(
            F.coalesce(_null_if_missing("member_id"), "id"), "bigint"
        ),
        "loan_amnt": parse_decimal(tape["loan_amnt"], MONEY),
        "term_months": read_first_integer(tape["term"]),
        "int_rate": parse_percent(tape["int_rate"], "decimal(5,2)"),
        "installment": parse_decimal(tape["installment"], "decimal(12,2)"),
        "issue_d": read_short_month(tape["issue_d"]),
        "last_pymnt_d": read_short_month(tape["last_pymnt_d"]),
        "loan_status": _null_if_missing("loan_status"),
        "loan_status_clean": F.when(is_default, DEFAULTED).otherwise(ACTIVE),
        "purpose": _null_if_missing("purpose"),
        "annual_inc": parse_decimal(tape["annual_inc"], "decimal(12,2)"),
        "emp_length": _null_if_missing("emp_length"),
        "addr_state": _null_if_missing("addr_state"),
        **{name: parse_decimal(tape[name], MONEY) for name in extra_amounts},
    }
    faulty_field = (
        F.when(F.isnotnull("ragged_line"), WHOLE_LINE_MARKER)
        .when(F.isnull("id"), "id")
        .when(F.isnull("member_id"), "member_id")
        .when(F.isnull("loan_amnt"), "loan_amnt")
        .when(F.isnull("term_months"), "term")
        .when(F.isnull("issue_d"), "issue_d")
        .when(
            F.isnull("int_rate") & _null_if_missing("record.int_rate").isNotNull(),
            "int_rate",
        )
    )
    typed_columns = [expr.alias(name) for name, expr in parsed_exprs.items()]
    record = F.struct("*").dropFields(RAGGED_LINE_COLUMN).alias("record")
    return (
        tape.select(
            "record_no", *typed_columns, record, ragged_line(tape).alias("ragged_line")
        )
        .withColumn("faulty_field", faulty_field)
        .withColumn("record", F.when(F.isnotnull("faulty_field"), F.col("record")))
    )


def get_valid_records(screened: DataFrame) -> DataFrame:
    """Return the valid, typed records of a screened tape. Duplicates are kept."""
    return screened.filter(F.isnull("faulty_field")).drop(
        "faulty_field", "record", "ragged_line"
    )


def get_rejected_records(screened: DataFrame) -> DataFrame:
    """Return rejected records with their first invalid field, the reason and the raw ``record``."""
    raw_values = F.array(*[f"record.{name}" for name in TAPE_COLUMNS])
    raw_value = F.map_from_arrays(F.lit(list(TAPE_COLUMNS)), raw_values)[
        F.col("faulty_field")
    ]
    reason = F.when(F.isnotnull("ragged_line"), WRONG_FIELD_COUNT)
    reason = reason.when(_null_if_missing("raw_value").isNull(), "missing").otherwise(
        "unreadable"
    )
    return (
        screened.filter(F.isnotnull("faulty_field"))
        .withColumn("raw_value", F.coalesce("ragged_line", raw_value))
        .select(
            "record_no",
            "record.source_file",
            F.col("faulty_field").alias("column_name"),
            reason.alias("reason"),
            "raw_value",
            "record",
        )
    )


def clean_tape(tape: DataFrame, extra_amounts: Sequence[str] = ()) -> DataFrame:
    """Parse a raw tape and return its valid, typed records."""
    return get_valid_records(screen(tape, extra_amounts))


def current_records(records: DataFrame) -> DataFrame:
    """Deduplicate clean records, keeping the latest record for each loan."""
    return last_per_key(records, "id", ["record_no"])


def build_loans(records: DataFrame, *carry: str) -> DataFrame:
    """Build one loan dimension row per clean record, with ``record_no`` and ``carry`` columns."""
    return records.select(
        "record_no",
        F.col("id").alias("loan_id"),
        F.col("member_id").alias("customer_id"),
        null_to_unknown("purpose").alias("loan_type"),
        F.col("loan_amnt").alias("loan_amount"),
        F.col("int_rate").alias("interest_rate"),
        "term_months",
        F.col("issue_d").alias("origination_date"),
        F.col("loan_status_clean").alias("loan_status"),
        *carry,
    )


def build_customers(records: DataFrame) -> DataFrame:
    """Build the customer dimension from each borrower's earliest loan."""
    return get_earliest_customer_records(extract_customer_records(records)).select(
        *CUSTOMERS.columns
    )


def extract_customer_records(records: DataFrame) -> DataFrame:
    """Extract a customer row from each clean record, with its source loan id and record number.

    Age is null because tapes do not include it. Employment length is a proxy for employment type,
    and the issue month for the signup date.
    """
    return records.select(
        F.col("member_id").alias("customer_id"),
        F.lit(None).cast("int").alias("age"),
        F.col("annual_inc").alias("income"),
        income_band("annual_inc").alias("income_band"),
        null_to_unknown("emp_length").alias("employment_type"),
        census_region("addr_state").alias("region"),
        F.col("issue_d").alias("signup_date"),
        F.col("id").alias("loan_id"),
        "record_no",
    )


def get_earliest_customer_records(customer_records: DataFrame) -> DataFrame:
    """Return each customer's earliest record, breaking ties by lowest loan id, then record number."""
    return first_per_key(
        customer_records, "customer_id", ["signup_date", "loan_id", "record_no"]
    )


def _null_if_missing(
    name: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    return F.when(
        ~F.array_contains(F.lit(list(missing_tokens)), F.col(name)), F.col(name)
    )
