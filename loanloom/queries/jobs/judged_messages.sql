SELECT DISTINCT *,
       CASE WHEN payment_id IS NULL THEN 'null_key'
            WHEN loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM dim_loan)
                THEN 'unknown_loan'
            WHEN due_date IS NOT NULL AND due_date NOT IN (SELECT date_key FROM dim_date)
                THEN 'unknown_date'
       END AS reason
FROM payment_feed
