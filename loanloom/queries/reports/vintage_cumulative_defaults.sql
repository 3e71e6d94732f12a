-- uses: stg_loan stg_payments
WITH loan_ages AS (
    SELECT date_trunc('month', origination_date)::DATE AS vintage_month,
           date_diff('month', origination_date, defaulted_on) AS default_month,
           unnest(generate_series(0, date_diff('month', origination_date, DATE '2025-06-01')))
               AS age
    FROM stg_loan
    LEFT JOIN (
        SELECT loan_id, min(due_date) AS defaulted_on
        FROM stg_payments
        WHERE status = 'DEFAULTED'
        GROUP BY ALL
    ) USING (loan_id)
)
SELECT vintage_month,
       age::INT AS months_on_book,
       count(*) AS cohort_loans,
       count(*) FILTER (default_month <= age) AS defaulted_loans,
       round(100000 * defaulted_loans // cohort_loans * 0.00001, 4)::DECIMAL(5, 4)
           AS cumulative_default_rate
FROM loan_ages
GROUP BY vintage_month, age
