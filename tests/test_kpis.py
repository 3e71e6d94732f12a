"""Test the published KPI views against hand-computed values."""

import pytest

from loanloom.operators import default_rates, exposure
from loanloom.plans import views
from loanloom.scoring.features import model_features
from tests.support import make_df, collect_csv_lines

SEGMENTS = [
    "North,<25k,Auto,1,1,1.0000",
    "South,100k+,Home,3,1,0.3333",
    "South,100k+,Personal,1,1,1.0000",
    "Unknown,Unknown,Unknown,1,1,1.0000",
]
EXPECTED = {
    "kpi_default_rate_overall": ["0.5714,7,4"],
    "kpi_default_rate_by_month": [
        "2021-01-01,2,1,0.5000",
        "2021-02-01,1,1,1.0000",
        "2021-04-01,3,1,0.3333",
        "2021-05-01,1,1,1.0000",
    ],
    "kpi_default_rate_mom_change": [
        "2021-01-01,0.5000,,,1.0000",
        "2021-02-01,1.0000,0.5000,0.5000,0.3333",
        "2021-04-01,0.3333,1.0000,-0.6667,1.0000",
        "2021-05-01,1.0000,0.3333,0.6667,",
    ],
    "kpi_default_rate_rolling_avg": [
        "2021-01-01,0.5000,0.5000",
        "2021-02-01,1.0000,0.7500",
        "2021-04-01,0.3333,0.6111",
        "2021-05-01,1.0000,0.7778",
    ],
    "kpi_default_rate_by_segment": SEGMENTS,
    "kpi_funnel": SEGMENTS,
    "kpi_delinquency_buckets": [
        "1-29 DPD,1,200.00,0.1111",
        "30-59 DPD,2,250.00,0.2222",
        "60-89 DPD,2,300.00,0.2222",
        "90+ DPD,2,100.00,0.2222",
        "Current,2,200.00,0.2222",
    ],
    "kpi_portfolio_at_risk": ["0.8800,440.00,500.00"],
    "kpi_ead_lgd": [
        "1,1200.00,200.00,0.1667",
        "3,600.00,200.00,0.3333",
        "8,1600.00,50.00,0.0313",
    ],
    "kpi_recovery_rate": ["0.8676"],
    "kpi_top_risky_customers": [
        "1,North,<25k,200.00,1",
        "2,South,100k+,50.00,3",
        "3,Unknown,Unknown,200.00,1",
    ],
    "kpi_vintage_analysis": [
        "2021-01-01,0,1,0,0.0000",
        "2021-01-01,1,1,0,0.0000",
        "2021-01-01,6,3,2,0.6667",
        "2021-02-01,6,1,1,1.0000",
        "2021-04-01,6,1,0,0.0000",
        "2021-05-01,6,1,1,1.0000",
    ],
    "kpi_cohort_6mo_snapshot": [
        "2021-01-01,3,2,0.6667,3",
        "2021-02-01,1,1,1.0000,1",
        "2021-04-01,1,0,0.0000,4",
        "2021-05-01,1,1,1.0000,1",
    ],
}


def test_merge_label_variants_ignores_case_and_accents_but_not_spaces():
    regions = ["north", "NORTH", "Nórth", "No\N{COMBINING ACUTE ACCENT}rth", "North "]
    segments_df = make_df(
        "region string, income_band string, loan_type string, total_loans bigint, defaults bigint",
        [(region, "<25k", "Auto", 2, 1) for region in regions],
    )
    assert collect_csv_lines(default_rates.merge_label_variants(segments_df)) == [
        "NORTH,<25k,Auto,8,4,0.5000",
        "North ,<25k,Auto,2,1,0.5000",
    ]


@pytest.fixture
def exposures():
    return make_df(
        "customer_id bigint, region string, total_ead decimal(24,2)",
        [
            (1, "a", 50),
            (2, "a", 20),
            (3, "a", 20),
            (4, "a", 10),
            (5, "b", 5),
            (6, "b", -5),
        ],
    )


def test_top_n_includes_ties(exposures):
    assert collect_csv_lines(exposure.rank_customers(exposures, top_n=2)) == [
        "1,a,50.00,1",
        "2,a,20.00,2",
        "3,a,20.00,2",
    ]


def test_regional_share_denominator_includes_customers_outside_top_n(exposures):
    assert collect_csv_lines(exposure.top_customers_by_region(exposures, top_n=2)) == [
        "1,a,50.00,1,0.5000",
        "2,a,20.00,2,0.2000",
        "3,a,20.00,2,0.2000",
        "5,b,5.00,1,",
        "6,b,-5.00,2,",
    ]
