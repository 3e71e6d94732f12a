-- uses: stg_loan
-- Rates are cut off at 5 places by integer division and then rounded, which is exact.
SELECT date_trunc('month', origination_date)::DATE AS origination_month,
       count(*) AS loans_originated,
       count(*) FILTER (loan_status = 'DEFAULTED') AS defaults,
       round(100000 * defaults // loans_originated * 0.00001, 4)::DECIMAL(5, 4) AS default_rate
FROM stg_loan
GROUP BY origination_month
