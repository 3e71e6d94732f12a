-- uses: typed_customers typed_loans typed_days typed_payments
SELECT relation, key_value, count(*) AS n
FROM (
    SELECT 'loan_customer' AS relation, customer_id::VARCHAR AS key_value
    FROM typed_loans ANTI JOIN typed_customers USING (customer_id)
    UNION ALL
    SELECT 'payment_loan', loan_id::VARCHAR
    FROM typed_payments ANTI JOIN typed_loans USING (loan_id)
    UNION ALL
    SELECT 'payment_date', due_date::VARCHAR
    FROM typed_payments ANTI JOIN typed_days ON due_date = date_key
)
WHERE key_value IS NOT NULL
GROUP BY ALL
