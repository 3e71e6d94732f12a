-- uses: tape_current_loans tape_installments
SELECT loan_type,
       year(origination_date)::INT AS issue_year,
       count(*) AS total_loans,
       count(*) FILTER (loan_status = 'DEFAULTED') AS defaults,
       round(100000 * defaults // total_loans * 0.00001, 4)::DECIMAL(5, 4) AS default_rate,
       coalesce(sum(ead), 0)::DECIMAL(24, 2) AS total_ead,
       coalesce(sum(loan_amount) FILTER (ead IS NOT NULL), 0)::DECIMAL(24, 2) AS exposed_principal,
       (1 - round((total_ead * 10000000)::HUGEINT
                  // nullif((exposed_principal * 100)::HUGEINT, 0) * 0.00001, 4))::DECIMAL(24, 4)
           AS recovery_rate
FROM tape_current_loans AS loans
LEFT JOIN (
    SELECT record_no, sum(amount_due - amount_paid) AS ead FROM tape_installments GROUP BY ALL
) AS unpaid ON unpaid.record_no = loans.record_no AND loan_status = 'DEFAULTED'
WHERE loan_amount > 0
GROUP BY loan_type, issue_year
