SELECT table_name, column_name, bad_value, count(*) AS n
FROM (
    SELECT 'dim_loan' AS table_name, 'loan_status' AS column_name,
           upper(trim(loan_status, ' ')) AS bad_value, ['ACTIVE', 'DEFAULTED'] AS allowed
    FROM dim_loan
    UNION ALL
    SELECT 'fact_payments', 'status', upper(trim(status, ' ')), ['PAID', 'LATE', 'DEFAULTED']
    FROM fact_payments
    UNION ALL
    SELECT 'dim_customer', 'income_band', income_band,
           ['<25k', '25k-50k', '50k-75k', '75k-100k', '100k+', 'Unknown']
    FROM dim_customer
)
WHERE bad_value IS NOT NULL AND NOT list_contains(allowed, bad_value)
GROUP BY ALL
