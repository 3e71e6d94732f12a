-- uses: judged_customers judged_loans judged_days judged_payments
SELECT table_name,
       count(verdict) AS rows_read,
       count(*) FILTER (verdict = 'loaded') AS rows_loaded,
       count(*) FILTER (verdict = 'bad_type') AS bad_type,
       count(*) FILTER (verdict = 'null_key') AS null_key,
       count(*) FILTER (verdict = 'repeated_key') AS repeated_key,
       count(*) FILTER (verdict = 'orphan') AS orphan
FROM unnest(['dim_customer', 'dim_loan', 'dim_date', 'fact_payments']) AS names (table_name)
LEFT JOIN (
    SELECT 'dim_customer' AS table_name, verdict FROM judged_customers
    UNION ALL SELECT 'dim_loan', verdict FROM judged_loans
    UNION ALL SELECT 'dim_date', verdict FROM judged_days
    UNION ALL SELECT 'fact_payments', verdict FROM judged_payments
) USING (table_name)
GROUP BY ALL
