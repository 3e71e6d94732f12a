SELECT 'dim_customer_key' AS rule_name, count(*) AS n
FROM (FROM dim_customer QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1)
UNION ALL
SELECT 'dim_loan_key', count(*)
FROM (FROM dim_loan QUALIFY loan_id IS NULL OR count(*) OVER (PARTITION BY loan_id) > 1)
UNION ALL
SELECT 'dim_date_key', count(*)
FROM (FROM dim_date QUALIFY date_key IS NULL OR count(*) OVER (PARTITION BY date_key) > 1)
UNION ALL
SELECT 'fact_payments_key', count(*)
FROM (FROM fact_payments QUALIFY payment_id IS NULL OR count(*) OVER (PARTITION BY payment_id) > 1)
UNION ALL
SELECT 'loan_customer', count(customer_id) FROM dim_loan ANTI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT 'payment_loan', count(loan_id) FROM fact_payments ANTI JOIN dim_loan USING (loan_id)
UNION ALL
SELECT 'payment_date', count(due_date) FROM fact_payments ANTI JOIN dim_date ON due_date = date_key
