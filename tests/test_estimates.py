"""Test that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from loanloom.operators import estimates
from loanloom.queries import reports
from loanloom.queries.catalog import duckdb_sql
from tests.support import connect_duckdb, rows

BILLED_PAYMENTS_SQL = """
    FROM fact_payments JOIN dim_loan USING (loan_id) WHERE loan_amount > 0 AND due_date IS NOT NULL
"""


def test_days_late_quantiles_are_within_rank_error(spark, any_folder):
    groups = connect_duckdb(any_folder).sql(f"""
        SELECT (coalesce(loan_type, 'Unknown'), year(due_date)), list(days_late ORDER BY days_late)
        {BILLED_PAYMENTS_SQL} AND days_late > 0 GROUP BY 1
    """)
    delays_by_group = dict(groups.fetchall())
    result = rows(reports.approx_days_late_quantiles(spark, any_folder))
    assert [row[:2] for row in result] == sorted(delays_by_group)
    for loan_type, year, count, *quantiles in result:
        delays = delays_by_group[loan_type, year]
        assert count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_borrower_counts_are_within_five_percent(spark, any_folder):
    monthly_stats = connect_duckdb(any_folder).sql(f"""
        SELECT date_trunc('month', due_date)::DATE, count(*), count(DISTINCT customer_id),
               coalesce(list(DISTINCT customer_id) FILTER (days_late > 0), [])
        {BILLED_PAYMENTS_SQL} AND customer_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """)
    result = rows(reports.approx_late_borrowers(spark, any_folder))
    ever_late_ids = set()
    for row, (month, installments, billed_count, late_ids) in zip(
        result, monthly_stats.fetchall(), strict=True
    ):
        ever_late_ids.update(late_ids)
        assert row[:2] == (month, installments)
        for estimate, exact in zip(
            row[2:], (billed_count, len(late_ids), len(ever_late_ids)), strict=True
        ):
            assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_borrower_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    ids_df = spark.range(300_000).select(F.col("id").alias("loan_id"))
    loans_df = ids_df.withColumn("customer_id", F.expr("loan_id div 2"))
    payments_df = ids_df.selectExpr(
        "*", "DATE '2024-03-09' due_date", "int(loan_id < 1e5) days_late"
    )
    [(_, installments, *borrower_counts)] = rows(
        estimates.late_borrowers(loans_df, payments_df)
    )
    assert installments == 300_000
    assert borrower_counts == pytest.approx([150_000, 50_000, 50_000], rel=0.05)


def test_exposure_percentiles_are_consistent_with_exact_ranks(spark, any_folder):
    exact = connect_duckdb(any_folder).sql(duckdb_sql("kpi_top_risky_customers"))
    result = rows(reports.approx_exposure_percentile(spark, any_folder))
    assert [row[:2] for row in result] == sorted(
        exact.select("customer_id, total_ead").fetchall()
    )
    totals = sorted(total for _, total, _ in result)
    for _, total, percentile in result:
        lower_bound = 100 * bisect_left(totals, total) / len(totals) - 1
        upper_bound = 100 * bisect_right(totals, total) / len(totals) + 2
        assert max(lower_bound, 1) <= percentile <= min(upper_bound, 100)
    percentiles = [percentile for _, percentile in sorted({row[1:] for row in result})]
    assert len(percentiles) == len(set(totals))
    assert percentiles == sorted(percentiles)
