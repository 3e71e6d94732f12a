"""Input tables that the named queries read from a folder."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import exposure, staging
from loanloom.schema import CALENDAR, CUSTOMERS, LOANS, PAYMENTS
from loanloom.scoring.features import model_features
from loanloom.sources.book import read_table, table_path
from loanloom.sources.tape_files import read_tape

# Default as-of dates for the loan tape and the stored loan book.
TAPE_AS_OF = date(2016, 1, 1)
BOOK_AS_OF = date(2025, 6, 1)


class Inputs:
    """A folder's input tables and commonly derived DataFrames, each loaded on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tape_path = table_path(folder, "loan_tape")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def tape(self) -> DataFrame:
        return read_tape(self.spark, self.tape_path)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS.name)

    @cached_property
    def loans(self) -> DataFrame:
        return self.table(LOANS.name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR.name)

    @cached_property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS.name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("payment_feed")

    @cached_property
    def notices(self) -> DataFrame:
        return self.table("servicing_notices")

    @cached_property
    def applications(self) -> DataFrame:
        return self.table("applicants")

    @cached_property
    def staged_customers(self) -> DataFrame:
        return staging.stage_customers(self.customers)

    @cached_property
    def staged_loans(self) -> DataFrame:
        return staging.stage_loans(self.loans)

    @cached_property
    def staged_payments(self) -> DataFrame:
        return staging.stage_payments(self.payments)

    @cached_property
    def loan_exposures(self) -> DataFrame:
        totals = exposure.loan_totals(self.staged_payments)
        return exposure.defaulted_exposures(self.staged_loans, totals)

    @cached_property
    def customer_exposures(self) -> DataFrame:
        return exposure.customer_exposures(self.loan_exposures, self.staged_customers)

    @cached_property
    def features(self) -> DataFrame:
        return model_features(self.loans, self.customers)
