-- uses: typed_customers typed_loans typed_days typed_payments
SELECT table_name, key_value, count(*) AS n
FROM (
    SELECT 'raw_customer' AS table_name, customer_id::VARCHAR AS key_value FROM typed_customers
    UNION ALL SELECT 'raw_loan', loan_id::VARCHAR FROM typed_loans
    UNION ALL SELECT 'raw_date', date_key::VARCHAR FROM typed_days
    UNION ALL SELECT 'raw_payments', payment_id::VARCHAR FROM typed_payments
)
GROUP BY table_name, key_value
HAVING n > 1 OR key_value IS NULL
