"""Queries on the raw loan tape."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import tape
from loanloom.plans.exports import quarantine_rejects
from loanloom.queries.inputs import TAPE_AS_OF, Inputs
from loanloom.schema import PAYMENTS
from loanloom.sources.scratch import materialize, create_scratch_folder


def tape_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid tape records with typed values and a normalized status."""
    return tape.clean_tape(Inputs(spark, folder).tape)


def tape_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected records with the invalid field and reason, so the sender can correct them."""
    quarantine_path = f"{create_scratch_folder(spark, 'rejects')}/quarantine"
    return quarantine_rejects(Inputs(spark, folder).tape, quarantine_path).drop(
        "record"
    )


def tape_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from each borrower's earliest loan on the tape."""
    return tape.build_customers(tape_clean(spark, folder))


def tape_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Build the loan dimension with one row per valid tape record."""
    return tape.build_loans(tape_clean(spark, folder))
