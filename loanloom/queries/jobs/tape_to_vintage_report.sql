-- uses: tape_current_loans tape_installments
SELECT date_trunc('month', origination_date)::DATE AS vintage_month,
       date_diff('month', origination_date, due_date)::INT AS months_on_book,
       count(*) AS loans_in_cohort,
       count(*) FILTER (status = 'DEFAULTED') AS cumulative_defaults,
       round(100000 * cumulative_defaults // loans_in_cohort * 0.00001, 4)::DECIMAL(5, 4)
           AS cohort_default_rate
FROM tape_installments
JOIN tape_current_loans USING (record_no)
WHERE loan_amount > 0
GROUP BY vintage_month, months_on_book
