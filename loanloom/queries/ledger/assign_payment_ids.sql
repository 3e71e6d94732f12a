SELECT payment_id,
       loan_id,
       row_number() OVER (ORDER BY loan_id NULLS FIRST, due_date NULLS FIRST, payment_id)
           AS new_payment_id,
       row_number() OVER (PARTITION BY loan_id ORDER BY due_date NULLS FIRST, payment_id)
           AS installment_no
FROM fact_payments
