SELECT * REPLACE (coalesce(loan_type, 'Unknown') AS loan_type,
                  upper(trim(loan_status, ' ')) AS loan_status)
FROM dim_loan
WHERE loan_id IS NOT NULL AND loan_amount > 0
