-- uses: stg_loan stg_customer
SELECT *, loan_status IS NOT DISTINCT FROM 'DEFAULTED' AS defaulted
FROM stg_loan
JOIN stg_customer USING (customer_id)
