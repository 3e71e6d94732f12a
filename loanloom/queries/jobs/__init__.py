"""Dry runs of the write jobs. Each writes to a scratch folder and returns the job's result.

The input tables are never modified. To persist the output, call ``loanloom.plans`` instead.
"""

import uuid
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import tape
from loanloom.plans import catalog_book, views
from loanloom.plans.exports import export_book, export_ledger_from_terms
from loanloom.plans.model_registry import ModelRegistry
from loanloom.plans.risk_scores import score_tape, train_and_export
from loanloom.plans.tape_report import build_vintage_report
from loanloom.queries.inputs import BOOK_AS_OF, TAPE_AS_OF, Inputs
from loanloom.schema import CALENDAR, CUSTOMERS, LOANS, PAYMENTS
from loanloom.scoring.features import LABEL
from loanloom.scoring.model import PROBABILITY
from loanloom.sources.book import read_book
from loanloom.sources.scratch import materialize, create_scratch_folder

# Loan count, principal and exposure at default by fiscal quarter of origination and region. Loans
# are pre-aggregated per borrower before the customer join to limit skew from large borrowers.
EXPOSURE_BY_QUARTER_AND_REGION = """
    WITH borrowers AS (
        SELECT fiscal_period, customer_id, count(*) AS loans, count(ead) AS exposed_loans,
               sum(stg_loan.loan_amount) AS principal, sum(ead) AS ead
        FROM stg_loan
        JOIN dim_date ON date_key = origination_date
        LEFT JOIN kpi_ead_lgd USING (loan_id)
        GROUP BY fiscal_period, customer_id
    )
    SELECT fiscal_period,
           region,
           sum(loans) AS loans,
           CAST(sum(principal) AS DECIMAL(24, 2)) AS principal,
           sum(exposed_loans) AS exposed_loans,
           CAST(coalesce(sum(ead), 0) AS DECIMAL(24, 2)) AS total_ead
    FROM borrowers
    JOIN stg_customer USING (customer_id)
    GROUP BY fiscal_period, region
"""


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sixteen views and return each view's column names and row count."""
    view_names = views.publish_views(spark, folder)
    return views.summarize_views(views.list_views(spark, view_names)).drop(
        "control_total"
    )


def catalog_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create persistent views over empty tables, load the tables and query the views in a new session."""
    database = _generate_database_name()
    view_names = catalog_book.create_book_tables_and_views(
        spark, database, create_scratch_folder(spark, "warehouse")
    )
    catalog_book.overwrite_book_tables(
        spark, read_book(spark, folder, [CUSTOMERS, LOANS, PAYMENTS]), database
    )
    return views.summarize_views(
        views.list_views(spark.newSession(), view_names, database)
    )


def adhoc_view_query(
    spark: SparkSession, folder: str, sql: str = EXPOSURE_BY_QUARTER_AND_REGION
) -> DataFrame:
    """Run an ad hoc SQL query against the stored tables and published views."""
    views.publish_views(spark, folder)
    return views.run_sql(spark, sql)


def store_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the thirteen KPI tables and return each table's column names and row count."""
    book = read_book(spark, folder, [CUSTOMERS, LOANS, PAYMENTS])
    kpi_tables = views.store_kpis(spark, book, create_scratch_folder(spark, "kpis"))
    return views.summarize_views(kpi_tables).drop("control_total")


def terms_to_ledger(
    spark: SparkSession, folder: str, as_of: date = BOOK_AS_OF
) -> DataFrame:
    """Export the ledger and statuses derived from loan terms and notices, and return per-loan totals."""
    inputs = Inputs(spark, folder)
    output = create_scratch_folder(spark, "ledger-export")
    return export_ledger_from_terms(inputs.loans, inputs.notices, output, as_of)


def tape_to_vintage_report(
    spark: SparkSession, folder: str, as_of: date = TAPE_AS_OF
) -> DataFrame:
    """Run the pipeline that builds tables, views and the vintage report from the raw tape."""
    output = create_scratch_folder(spark, "tape-report")
    return build_vintage_report(spark, Inputs(spark, folder).tape_path, output, as_of)


def train_and_score_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default risk model and export a probability of default for every loan."""
    inputs = Inputs(spark, folder)
    return train_and_export(
        inputs.loans, inputs.customers, create_scratch_folder(spark, "scores")
    ).scores


def tape_to_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline that trains a model on the raw tape and scores every loan."""
    run = score_tape(
        spark, Inputs(spark, folder).tape_path, create_scratch_folder(spark, "scores")
    )
    return run.training.scored.select("loan_id", LABEL, PROBABILITY)


def risk_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported scores into ``dim_risk_score`` and left join the loans to it in SQL."""
    book = read_book(spark, folder, [LOANS, CUSTOMERS])
    database = _generate_database_name()
    export_folder = create_scratch_folder(spark, "scores")
    train_and_export(book[LOANS], book[CUSTOMERS], export_folder)
    catalog_book.create_book_tables_and_views(
        spark, database, create_scratch_folder(spark, "warehouse")
    )
    catalog_book.overwrite_book_tables(spark, book, database)
    catalog_book.load_risk_scores(spark, f"{export_folder}/dim_risk_score", database)
    return spark.sql(
        f"""SELECT loan.loan_id, customer_id, loan_amount, score.loan_id IS NOT NULL AS scored,
                   default_probability
            FROM {database}.dim_loan AS loan
            LEFT JOIN {database}.dim_risk_score AS score ON score.loan_id = loan.loan_id"""
    )


def model_promotion(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 1, 1),
    then: date = date(2024, 1, 1),
) -> DataFrame:
    """Train a champion model at cutoff ``first`` and compare it with a challenger at cutoff ``then``."""
    inputs = Inputs(spark, folder)
    registry = ModelRegistry(spark, create_scratch_folder(spark, "models"))
    registry.retrain(inputs.loans, inputs.customers, first)
    return registry.retrain(inputs.loans, inputs.customers, then)


def _generate_database_name() -> str:
    return f"book_{uuid.uuid4().hex}"


def _previous_month_start(day: date) -> date:
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)
