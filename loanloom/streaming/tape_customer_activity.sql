-- uses: tape_customers tape_loans tape_installments
SELECT tape_customers.*, count(DISTINCT record_no) AS loans, count(due_date) AS installments
FROM tape_customers
JOIN tape_loans USING (customer_id)
LEFT JOIN tape_installments USING (record_no)
GROUP BY ALL
