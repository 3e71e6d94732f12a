-- uses: tape_clean
WITH terms AS (
    SELECT *,
           if(last_pymnt_d IS NULL, term_months,
              least(greatest(date_diff('month', issue_d, last_pymnt_d) + 1, 0), term_months)) AS p,
           -- Principal over term in whole cents, rounded half to even.
           (abs(loan_amnt) * 100)::BIGINT AS cents,
           cents // term_months AS floor_cents,
           floor_cents + (2 * (cents % term_months) + floor_cents % 2 > term_months)::INT AS level,
           if(installment > 0, installment, sign(loan_amnt) * level * 0.01) AS amount,
           CASE loan_status WHEN 'In Grace Period' THEN 5 WHEN 'Late (16-30 days)' THEN 20
                            WHEN 'Late (31-120 days)' THEN 60 END AS delay,
           least(term_months, date_diff('month', issue_d, DATE '2016-01-01')) AS due
    FROM tape_clean
    WHERE term_months > 0
),
months AS (
    SELECT *, (issue_d + to_months(m::INT))::DATE AS due_date
    FROM (SELECT *, unnest(generate_series(1, due)) AS m FROM terms)
)
SELECT record_no,
       id AS loan_id,
       due_date,
       if(m <= p, due_date, NULL) AS paid_date,
       amount::DECIMAL(14, 2) AS amount_due,
       if(m <= p, amount, 0)::DECIMAL(14, 2) AS amount_paid,
       CASE WHEN m > p THEN DATE '2016-01-01' - due_date WHEN m = p AND delay > 0 THEN delay
            ELSE 0 END::INT AS days_late,
       CASE WHEN m > p THEN 'DEFAULTED' WHEN m = p AND delay > 0 THEN 'LATE'
            ELSE 'PAID' END AS status
FROM months
WHERE m <= p OR loan_status_clean = 'DEFAULTED'
