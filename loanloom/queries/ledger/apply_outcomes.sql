-- uses: expand_schedule
WITH notices AS (
    SELECT *, upper(trim(notice_type, ' ')) AS kind FROM servicing_notices WHERE installment_no >= 1
),
outcomes AS (
    SELECT *,
           EXISTS (FROM notices AS n
                   WHERE n.loan_id = s.loan_id AND kind = 'DEFAULT' AND installment_no <= m)
               AS missed,
           (SELECT coalesce(max(delay_days), 0) FROM notices AS n
            WHERE n.loan_id = s.loan_id AND kind = 'DELAY' AND installment_no = m
              AND delay_days > 0) AS delay
    FROM expand_schedule AS s
)
SELECT row_number() OVER (ORDER BY loan_id, due_date) AS payment_id,
       loan_id,
       due_date,
       if(missed, NULL, due_date + delay) AS paid_date,
       amount_due,
       if(missed, 0, amount_due)::DECIMAL(14, 2) AS amount_paid,
       if(missed, DATE '2025-06-01' - due_date, delay)::INT AS days_late,
       if(missed, 'DEFAULTED', if(delay > 0, 'LATE', 'PAID')) AS status
FROM outcomes
