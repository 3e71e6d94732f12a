-- uses: tape_clean
SELECT record_no, id AS loan_id, member_id AS customer_id,
       coalesce(purpose, 'Unknown') AS loan_type, loan_amnt AS loan_amount,
       int_rate AS interest_rate, term_months, issue_d AS origination_date,
       loan_status_clean AS loan_status
FROM tape_clean
