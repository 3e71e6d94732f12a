-- uses: stg_customer stg_loan stg_payments kpi_default_rate_overall kpi_default_rate_by_month
-- uses: kpi_default_rate_mom_change kpi_default_rate_rolling_avg kpi_default_rate_by_segment
-- uses: kpi_funnel kpi_delinquency_buckets kpi_portfolio_at_risk kpi_ead_lgd kpi_recovery_rate
-- uses: kpi_top_risky_customers kpi_vintage_analysis kpi_cohort_6mo_snapshot
SELECT *
FROM (VALUES
    ('stg_customer',
     'customer_id,age,income,income_band,employment_type,region,signup_date',
     (SELECT count(*) FROM stg_customer)),
    ('stg_loan',
     'loan_id,customer_id,loan_type,loan_amount,interest_rate,term_months,'
         || 'origination_date,loan_status',
     (SELECT count(*) FROM stg_loan)),
    ('stg_payments',
     'payment_id,loan_id,due_date,paid_date,amount_due,amount_paid,days_late,status,dpd_bucket',
     (SELECT count(*) FROM stg_payments)),
    ('kpi_default_rate_overall',
     'default_rate,total_loans,defaulted_loans',
     (SELECT count(*) FROM kpi_default_rate_overall)),
    ('kpi_default_rate_by_month',
     'origination_month,loans_originated,defaults,default_rate',
     (SELECT count(*) FROM kpi_default_rate_by_month)),
    ('kpi_default_rate_mom_change',
     'origination_month,default_rate,prev_month_default_rate,mom_change,next_month_default_rate',
     (SELECT count(*) FROM kpi_default_rate_mom_change)),
    ('kpi_default_rate_rolling_avg',
     'origination_month,default_rate,rolling_3mo_avg_default_rate',
     (SELECT count(*) FROM kpi_default_rate_rolling_avg)),
    ('kpi_default_rate_by_segment',
     'region,income_band,loan_type,total_loans,defaults,default_rate',
     (SELECT count(*) FROM kpi_default_rate_by_segment)),
    ('kpi_funnel',
     'region,income_band,loan_type,loans_approved,loans_defaulted,default_rate',
     (SELECT count(*) FROM kpi_funnel)),
    ('kpi_delinquency_buckets',
     'dpd_bucket,installment_count,total_amount_due,pct_of_installments',
     (SELECT count(*) FROM kpi_delinquency_buckets)),
    ('kpi_portfolio_at_risk',
     'portfolio_at_risk_ratio,balance_at_risk,total_outstanding',
     (SELECT count(*) FROM kpi_portfolio_at_risk)),
    ('kpi_ead_lgd',
     'loan_id,loan_amount,ead,lgd_ratio',
     (SELECT count(*) FROM kpi_ead_lgd)),
    ('kpi_recovery_rate',
     'recovery_rate',
     (SELECT count(*) FROM kpi_recovery_rate)),
    ('kpi_top_risky_customers',
     'customer_id,region,income_band,total_ead,risk_rank',
     (SELECT count(*) FROM kpi_top_risky_customers)),
    ('kpi_vintage_analysis',
     'vintage_month,months_on_book,loans_in_cohort,cumulative_defaults,cohort_default_rate',
     (SELECT count(*) FROM kpi_vintage_analysis)),
    ('kpi_cohort_6mo_snapshot',
     'vintage_month,loans_in_cohort,cumulative_defaults,cohort_default_rate,worst_cohort_rank',
     (SELECT count(*) FROM kpi_cohort_6mo_snapshot))
) AS published (view_name, column_names, row_count)
