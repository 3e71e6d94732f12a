"""Publish the staging and KPI views so that analysts can query them in SQL."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.functions.columns import null_to_zero
from loanloom.operators import default_rates, delinquency, exposure, staging, vintage
from loanloom.operators.frames import union_all
from loanloom.plans.view_definitions import SHARED_SUBQUERIES, VIEWS
from loanloom.schema import CUSTOMERS, LOANS, PAYMENTS, STAR_SCHEMA_TABLES
from loanloom.session import run_concurrently
from loanloom.sources.book import Book, read_table, table_path
from loanloom.sources.catalog import validate_database_name
from loanloom.sources.csv_files import write_csv
from loanloom.sources.filesystem import Location
from loanloom.sources.scratch import cached, materialize

Views = dict[str, DataFrame]

# Session config key for the loan book folder that the published views track.
TRACKED_FOLDER_CONF_KEY = "spark.loanloom.publishedBook"


class KpiAggregates(NamedTuple):
    """Intermediate aggregates of the loan book that the KPIs are derived from."""

    months: DataFrame
    segments: DataFrame
    buckets: DataFrame
    vintages: DataFrame
    balances: DataFrame


def publish_views(
    spark: SparkSession, book: Book | str, tracked_folder: str = ""
) -> list[str]:
    """Register the book's tables as temp views, then create or replace the sixteen views over them.

    No rows are read or written. If ``book`` is a folder of Parquet tables, every query lists its
    files again. DataFrames are registered as is, and refreshed only when a job in this session
    writes to the book stored in ``tracked_folder``.
    """
    spark.conf.set(TRACKED_FOLDER_CONF_KEY, tracked_folder.rstrip("/"))
    if isinstance(book, str):
        _register_parquet_views(spark, book)
    else:
        _register_table_views(book)
    return create_views(spark)


def create_views(spark: SparkSession, database: str | None = None) -> list[str]:
    """Create or replace the views: persistent in ``database`` if given, otherwise temporary."""
    view_type, prefix = (
        ("VIEW", f"{validate_database_name(database)}.")
        if database
        else ("TEMPORARY VIEW", "")
    )
    for name, definition in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{name} AS {definition.format(db=prefix)}"
        )
    return list(VIEWS)


def refresh_published_views(
    spark: SparkSession, folder: str, load_updated_tables: Callable[[], Book]
) -> None:
    """Refresh the published views after a write to ``folder``, if they track that folder."""
    if spark.conf.get(TRACKED_FOLDER_CONF_KEY, None) == folder.rstrip("/"):
        _register_table_views(load_updated_tables())


@contextmanager
def sharing_subqueries(spark: SparkSession) -> Iterator[None]:
    """Cache the subqueries shared by the published exposure views for the duration of the block."""
    subqueries = [spark.sql(subquery.format(db="")) for subquery in SHARED_SUBQUERIES]
    with ExitStack() as stack:
        for df in subqueries:
            stack.enter_context(cached(df))
        # Running the last subquery populates every cache. Otherwise each view would start a job to do so.
        subqueries[-1].write.save(format="noop", mode="append")
        yield


def store_kpis(spark: SparkSession, book: Book, output: str) -> Views:
    """Overwrite one Parquet table per KPI under ``output`` and return the written tables.

    Dashboards can then read the KPIs without scanning the loan book. Shared aggregates are
    materialized once, so all thirteen KPIs need only three scans of the ledger in total.
    """

    def write_kpi(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(output, name), mode="overwrite")
        return read_table(spark, output, name)

    customers = staging.stage_customers(book[CUSTOMERS])
    loans = staging.stage_loans(book[LOANS])
    aggregates = _build_kpi_aggregates(
        customers, loans, staging.stage_payments(book[PAYMENTS])
    )
    materialized = run_concurrently(
        spark, [partial(materialize, df, "kpis") for df in aggregates]
    )
    kpis = _build_kpi_views(customers, loans, KpiAggregates(*materialized))
    return dict(
        zip(
            kpis,
            run_concurrently(spark, [partial(write_kpi, *kpi) for kpi in kpis.items()]),
        )
    )


def list_views(
    spark: SparkSession, names: Sequence[str], database: str | None = None
) -> Views:
    """Return the views in ``names`` that exist in the session or ``database``, keyed by name."""
    in_clause, prefix = (
        (f"IN {validate_database_name(database)}", f"{database}.")
        if database
        else ("", "")
    )
    views_df = spark.sql(f"SHOW VIEWS {in_clause}").filter(
        F.col("viewName").isin(*names)
    )
    return {
        view.viewName: spark.table(prefix + view.viewName)
        for view in views_df.collect()
    }


def summarize_views(views: Views) -> DataFrame:
    """Return each view's column names, row count and control total (sum of numeric non-ID columns)."""

    def build_control_total(view: DataFrame) -> Column:
        numeric_columns = [
            field.name
            for field in view.schema
            if isinstance(field.dataType, NumericType)
        ]
        sums = [
            null_to_zero(F.sum(name))
            for name in numeric_columns
            if not name.endswith("_id")
        ]
        return sum((total.cast("decimal(34,4)") for total in sums), F.lit(0)).cast(
            "decimal(38,4)"
        )

    return union_all(
        view.agg(
            F.lit(name).alias("view_name"),
            F.lit(",".join(view.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            build_control_total(view).alias("control_total"),
        )
        for name, view in views.items()
    )


def run_sql(spark: SparkSession, sql: str, output: str | None = None) -> DataFrame:
    """Query the published tables and views, optionally exporting the result to a new CSV folder."""
    result_df = spark.sql(sql)
    return write_csv(result_df, output) if output else result_df


def _build_kpi_aggregates(
    customers: DataFrame, loans: DataFrame, payments: DataFrame
) -> KpiAggregates:
    return KpiAggregates(
        months=default_rates.default_rate_by_month(loans),
        segments=default_rates.default_rate_by_segment(loans, customers),
        buckets=delinquency.delinquency_buckets(payments),
        vintages=vintage.vintage_analysis(loans, payments),
        balances=exposure.loan_totals(payments).select(
            "loan_id", "balance", "ever_delinquent"
        ),
    )


def _build_kpi_views(
    customers: DataFrame, loans: DataFrame, aggregates: KpiAggregates
) -> Views:
    monthly_rates, segment_rates, dpd_buckets, vintages, balances = aggregates
    loan_exposures = exposure.defaulted_exposures(loans, balances)
    customer_exposures = exposure.customer_exposures(loan_exposures, customers)
    return {
        "kpi_default_rate_overall": default_rates.overall_default_rate(loans),
        "kpi_default_rate_by_month": monthly_rates,
        "kpi_default_rate_mom_change": default_rates.month_over_month(monthly_rates),
        "kpi_default_rate_rolling_avg": default_rates.rolling_average(monthly_rates),
        "kpi_default_rate_by_segment": segment_rates,
        "kpi_funnel": default_rates.default_funnel(segment_rates),
        "kpi_delinquency_buckets": dpd_buckets,
        "kpi_portfolio_at_risk": exposure.portfolio_at_risk(balances),
        "kpi_ead_lgd": exposure.loss_given_default(loan_exposures),
        "kpi_recovery_rate": exposure.recovery_rate(loan_exposures),
        "kpi_top_risky_customers": exposure.rank_customers(customer_exposures),
        "kpi_vintage_analysis": vintages,
        "kpi_cohort_6mo_snapshot": vintage.cohort_snapshot(vintages),
    }


def _register_table_views(book: Book) -> None:
    for table, df in book.items():
        df.select(*table.columns).createOrReplaceTempView(table.name)


def _register_parquet_views(spark: SparkSession, folder: str) -> None:
    for table in STAR_SCHEMA_TABLES:
        path = table_path(folder, table.name)
        if Location(spark, path).exists():
            source = "parquet.`{}`".format(path.replace("`", "``"))
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS SELECT * FROM {source}"
            )
