-- uses: stg_payments
SELECT loan_id, derived AS loan_status, stored_status,
       derived IS DISTINCT FROM stored_status AS changed
FROM (
    SELECT loan_id,
           upper(trim(loan_status, ' ')) AS stored_status,
           if(loan_id IN (SELECT loan_id FROM stg_payments WHERE status = 'DEFAULTED'),
              'DEFAULTED', 'ACTIVE') AS derived
    FROM dim_loan
)
