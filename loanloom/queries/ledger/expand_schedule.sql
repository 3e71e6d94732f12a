WITH terms AS (
    SELECT *,
           -- Principal over term in whole cents, rounded half to even.
           (abs(loan_amount) * 100)::BIGINT AS cents,
           cents // term_months AS floor_cents,
           floor_cents + (2 * (cents % term_months) + floor_cents % 2 > term_months)::INT AS level,
           least(term_months, (DATE '2025-06-01' - origination_date) // 30) AS due
    FROM dim_loan
    WHERE term_months >= 1 AND origination_date IS NOT NULL
)
SELECT loan_id, n::INT AS m, origination_date + 30 * m AS due_date,
       (sign(loan_amount) * level * 0.01)::DECIMAL(14, 2) AS amount_due
FROM (SELECT *, unnest(generate_series(1, due)) AS n FROM terms)
