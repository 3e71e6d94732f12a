"""Test exporting the ledger derived from loan terms and servicing notices. All rows are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from loanloom.plans import exports
from loanloom.schema import LOANS, PAYMENTS
from loanloom.sources.csv_files import export_csv
from tests.awkward_tables import NOTICE_SCHEMA
from tests.support import executed_plans, make_df, collect_csv_lines

# Loan 2 is duplicated. Other loans have a null ID, a null amount, or no installments due yet.
LOAN_LINES = """
    1,1,Auto,1200,9,12,2021-04-01,DEFAULTED
    2,1,Auto,2400,9,12,2021-04-01,ACTIVE
    2,1,Auto,2400,9,12,2021-04-01,ACTIVE
    ,1,Auto,1200,9,12,2021-04-01,DEFAULTED
    3,,,,,12,2021-04-01,
    4,1,Auto,1200,9,12,2021-06-15,DEFAULTED
"""
NOTICE_LINES = "1,2,3,DEFAULT,\n2,2,1,DELAY,9\n2,2,1,DELAY,9\n3,,1,DEFAULT,\n4,4,1,DEFAULT,\n5,1,,,"


def run_export(spark, output_dir, loans=LOAN_LINES) -> tuple[list[str], list[str]]:
    """Run the export and return the per-loan report and written control totals as CSV lines."""
    input_dfs = make_df(LOANS.schema, loans), make_df(NOTICE_SCHEMA, NOTICE_LINES)
    report_df = exports.export_ledger_from_terms(
        *input_dfs, str(output_dir), date(2021, 6, 30)
    )
    return collect_csv_lines(report_df), collect_csv_lines(
        spark.read.csv(f"{output_dir}/control_totals", header=True)
    )


def test_edge_case_loans_are_counted_and_empty_export_overwrites_them(spark, tmp_path):
    report, totals = run_export(spark, tmp_path)
    assert report == [
        ",ACTIVE,0,0,0.00,0.00,",
        "1,ACTIVE,3,0,300.00,300.00,4",
        "2,DEFAULTED,6,2,1200.00,800.00,7",
        "2,DEFAULTED,6,2,1200.00,800.00,7",
        "3,ACTIVE,3,0,0.00,0.00,13",
        "4,ACTIVE,0,0,0.00,0.00,",
    ]
    assert totals == ["dim_loan,6,2", "fact_payments,15,2"]
    assert run_export(spark, tmp_path, loans=()) == (
        [],
        ["dim_loan,0,0", "fact_payments,0,0"],
    )


def test_each_written_installment_is_read_back_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_row():
        rows_read.add(1)
        return True

    def export_and_count(df, output_dir, table_name):
        written_df = export_csv(df, output_dir, table_name)
        return (
            written_df.filter(count_row.asNondeterministic()())
            if table_name == PAYMENTS.name
            else written_df
        )

    monkeypatch.setattr(exports, "export_csv", export_and_count)
    run_export(spark, tmp_path)
    assert rows_read.value == 15


def test_status_export_reuses_cached_loan_totals_without_reaggregating(spark, tmp_path):
    with executed_plans(spark) as plans:
        run_export(spark, tmp_path)
    [status_plan] = [
        plan for plan in plans if f"Arguments: file:{tmp_path}/{LOANS.name}," in plan
    ]
    assert "InMemoryTableScan" in status_plan
    assert "Functions: []" not in status_plan
