-- uses: segmented_loans
SELECT min(l.region) AS region, min(l.income_band) AS income_band, min(l.loan_type) AS loan_type,
       count(*) AS total_loans,
       count(*) FILTER (defaulted) AS defaults,
       round(100000 * defaults // total_loans * 0.00001, 4)::DECIMAL(5, 4) AS default_rate
FROM segmented_loans AS l
GROUP BY lower(strip_accents(l.region)), lower(strip_accents(l.income_band)),
         lower(strip_accents(l.loan_type))
