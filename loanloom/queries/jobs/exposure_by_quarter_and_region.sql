-- uses: segmented_loans kpi_ead_lgd
SELECT fiscal_period,
       region,
       count(*) AS loans,
       sum(segmented_loans.loan_amount)::DECIMAL(24, 2) AS principal,
       count(ead) AS exposed_loans,
       coalesce(sum(ead), 0)::DECIMAL(24, 2) AS total_ead
FROM segmented_loans
JOIN dim_date ON date_key = origination_date
LEFT JOIN kpi_ead_lgd USING (loan_id)
GROUP BY ALL
