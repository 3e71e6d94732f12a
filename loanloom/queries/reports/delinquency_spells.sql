-- uses: stg_payments
WITH runs AS (
    SELECT *,
           sum((days_late = 0)::INT) OVER in_due_order AS run,
           lead(payment_id) OVER in_due_order IS NOT NULL AS has_next
    FROM stg_payments
    WHERE loan_id IS NOT NULL AND due_date IS NOT NULL
    WINDOW in_due_order AS (PARTITION BY loan_id ORDER BY due_date, payment_id)
)
SELECT loan_id,
       row_number() OVER (PARTITION BY loan_id ORDER BY run) AS spell_no,
       min(due_date) AS first_due_date,
       max(due_date) AS last_due_date,
       count(*) AS installments,
       max(days_late) AS max_days_late,
       sum(amount_due - amount_paid)::DECIMAL(24, 2) AS unpaid,
       bool_and(has_next) AS cured
FROM runs
WHERE days_late <> 0
GROUP BY loan_id, run
