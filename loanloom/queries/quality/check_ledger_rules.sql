-- uses: stg_payments
SELECT payment_id, rule_name, loan_id
FROM (
    SELECT payment_id,
           loan_id,
           status = 'PAID' AND amount_paid <> amount_due AS amount_mismatch,
           amount_paid > 0 AND paid_date IS NULL AS paid_without_date,
           days_late < 0 AS negative_days,
           due_date > DATE '2025-06-01' AS not_yet_due,
           due_date < origination_date AS before_origination,
           loan_id IS NOT NULL AND due_date IS NOT NULL
               AND payment_id > min(payment_id) OVER (PARTITION BY loan_id, due_date, amount_due)
               AS posted_twice
    FROM stg_payments
    LEFT JOIN dim_loan USING (loan_id)
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (payment_id, loan_id))))
WHERE broken
