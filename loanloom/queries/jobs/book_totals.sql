SELECT table_name,
       count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount_total,
       max(day) AS last_date
FROM unnest(['dim_customer', 'dim_loan', 'dim_date', 'fact_payments']) AS names (table_name)
LEFT JOIN (
    SELECT 'dim_customer' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells,
           concat(income_band, employment_type, region) AS text, income AS amount,
           signup_date AS day
    FROM dim_customer
    UNION ALL
    SELECT 'dim_loan', [UNPACK(COLUMNS(*)::TEXT)], concat(loan_type, loan_status), loan_amount,
           origination_date
    FROM dim_loan
    UNION ALL
    SELECT 'dim_date', [UNPACK(COLUMNS(*)::TEXT)], concat(month_name, fiscal_period), NULL, date_key
    FROM dim_date
    UNION ALL
    SELECT 'fact_payments', [UNPACK(COLUMNS(*)::TEXT)], status, amount_due, due_date
    FROM fact_payments
) USING (table_name)
GROUP BY ALL
