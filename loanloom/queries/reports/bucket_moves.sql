-- uses: stg_payments
-- One row per installment. The last one of a loan has no to_bucket.
SELECT dpd_bucket AS from_bucket,
       lead(dpd_bucket) OVER (PARTITION BY loan_id ORDER BY due_date, payment_id) AS to_bucket
FROM stg_payments
WHERE loan_id IS NOT NULL AND due_date IS NOT NULL
