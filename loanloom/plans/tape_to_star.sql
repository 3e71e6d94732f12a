-- uses: tape_customers tape_loans tape_ledger tape_calendar
SELECT table_name,
       count(day) AS row_count,
       count(*) FILTER (status = 'DEFAULTED') AS defaulted_rows,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total,
       min(day) AS first_date,
       max(day) AS last_date
FROM unnest(['dim_customer', 'dim_loan', 'dim_date', 'fact_payments']) AS names (table_name)
LEFT JOIN (
    SELECT 'dim_customer' AS table_name, NULL AS status, income AS amount, signup_date AS day
    FROM tape_customers
    UNION ALL SELECT 'dim_loan', loan_status, loan_amount, origination_date FROM tape_loans
    UNION ALL SELECT 'dim_date', NULL, NULL, date_key FROM tape_calendar
    UNION ALL SELECT 'fact_payments', status, amount_due, due_date FROM tape_ledger
) USING (table_name)
GROUP BY ALL
