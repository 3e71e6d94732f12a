SELECT 'customers' AS metric, count(*) AS n FROM dim_customer
UNION ALL SELECT 'loans', count(*) FROM dim_loan
UNION ALL SELECT 'defaulted_loans', count(*) FROM dim_loan WHERE loan_status = 'DEFAULTED'
UNION ALL SELECT 'calendar_days', count(*) FROM dim_date
UNION ALL SELECT 'payments', count(*) FROM fact_payments
