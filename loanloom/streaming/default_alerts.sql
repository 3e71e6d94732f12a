-- uses: stg_loan
SELECT DISTINCT ON (loan_id)
       loan_id, customer_id, coalesce(region, 'Unknown') AS region, message_id, posted_at
FROM payment_feed
JOIN stg_loan USING (loan_id)
LEFT JOIN dim_customer USING (customer_id)
WHERE upper(trim(status, ' ')) = 'DEFAULTED' AND loan_status IS DISTINCT FROM 'DEFAULTED'
ORDER BY loan_id, posted_at, message_id
