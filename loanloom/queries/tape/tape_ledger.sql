-- uses: tape_installments
SELECT row_number() OVER (ORDER BY record_no, due_date) AS payment_id, * EXCLUDE record_no
FROM tape_installments
