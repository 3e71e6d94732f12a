-- uses: apply_outcomes
SELECT loan_id,
       if(bool_or(status = 'DEFAULTED'), 'DEFAULTED', 'ACTIVE') AS loan_status,
       count(payment_id) AS installments,
       count(*) FILTER (status = 'LATE') AS late_installments,
       coalesce(sum(amount_due), 0)::DECIMAL(24, 2) AS amount_due,
       coalesce(sum(amount_paid), 0)::DECIMAL(24, 2) AS amount_paid,
       min(payment_id) AS first_payment_id
FROM dim_loan
LEFT JOIN apply_outcomes USING (loan_id)
GROUP BY loan_id
