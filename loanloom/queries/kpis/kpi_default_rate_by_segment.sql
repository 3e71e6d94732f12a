-- uses: segmented_loans
SELECT region, income_band, loan_type,
       count(*) AS total_loans,
       count(*) FILTER (defaulted) AS defaults,
       round(100000 * defaults // total_loans * 0.00001, 4)::DECIMAL(5, 4) AS default_rate
FROM segmented_loans
GROUP BY region, income_band, loan_type
