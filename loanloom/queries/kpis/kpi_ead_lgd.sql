-- uses: stg_loan loan_balances
SELECT loan_id,
       loan_amount,
       balance::DECIMAL(24, 2) AS ead,
       round((ead * 10000000)::HUGEINT
             // nullif((loan_amount * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4) AS lgd_ratio
FROM stg_loan
JOIN loan_balances USING (loan_id)
WHERE loan_status = 'DEFAULTED'
