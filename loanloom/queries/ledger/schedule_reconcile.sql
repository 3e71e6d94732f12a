-- uses: expand_schedule stg_payments
SELECT loan_id, due_date,
       CASE WHEN postings = 0 THEN 'missing'
            WHEN m IS NULL THEN 'unscheduled'
            WHEN postings > 1 THEN 'repeated'
            WHEN posted_amount <> scheduled_amount THEN 'amount'
       END AS finding,
       scheduled_amount, postings, posted_amount
FROM (
    SELECT loan_id, due_date, m, scheduled.amount_due AS scheduled_amount,
           count(payment_id) AS postings,
           coalesce(sum(posted.amount_due), 0)::DECIMAL(24, 2) AS posted_amount
    FROM expand_schedule AS scheduled
    FULL JOIN stg_payments AS posted USING (loan_id, due_date)
    WHERE loan_id IS NOT NULL AND due_date IS NOT NULL
    GROUP BY ALL
)
WHERE finding IS NOT NULL
