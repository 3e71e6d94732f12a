"""Test the physical query plans produced when no table is small enough to broadcast."""

import re

import pytest
from loanloom.plans import views
from loanloom.queries.catalog import named_queries
from tests.support import ledger_scans, physical_plan


@pytest.fixture
def plan_of(spark, sample_folder, as_if_large):
    return lambda name: physical_plan(named_queries()[name](spark, sample_folder))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("kpi_ead_lgd")
    assert "GreaterThan(loan_amount,0.00)" in plan
    assert "due_date" not in plan and "interest_rate" not in plan


@pytest.mark.parametrize("name", ["apply_outcomes"])
def test_generated_installments_are_never_shuffled(plan_of, name):
    plan_after_explode = plan_of(name).partition("Generate explode")[0]
    assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize("name", ["tape_clean", "tape_customers"])
def test_tape_parsing_codegen_stays_below_jit_method_size_limit(
    spark, sample_folder, capsys, name
):
    result_df = named_queries()[name](spark, sample_folder)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("name", ["check_foreign_keys", "check_stored_keys"])
def test_foreign_keys_are_aggregated_before_join(plan_of, name):
    join_inputs = re.findall(r"SortMergeJoin .*\n.* Sort .*\n\W*(\w+)", plan_of(name))
    assert join_inputs == ["HashAggregate"] * 3


@pytest.mark.parametrize(
    "name, most", [("delinquency_spells", 1), ("assign_payment_ids", 1)]
)
def test_ledger_scan_count_is_within_limit(
    spark, sample_folder, as_if_large, name, most
):
    with ledger_scans(spark) as scans:
        named_queries()[name](spark, sample_folder).collect()
    assert 0 < len(scans) <= most


def test_publish_views_does_not_scan_ledger(spark, sample_folder, as_if_large):
    with ledger_scans(spark) as scans:
        views.publish_views(spark, sample_folder)
        views.run_sql(spark, "SELECT 1").collect()
    assert scans == []
