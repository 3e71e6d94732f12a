-- uses: segmented_loans loan_balances
SELECT region, income_band, loan_type, total_loans, defaults,
       round(100000 * defaults // total_loans * 0.00001, 4)::DECIMAL(5, 4) AS default_rate,
       total_outstanding,
       round((at_risk * 10000000)::HUGEINT
             // nullif((total_outstanding * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4)
           AS portfolio_at_risk_ratio,
       (1 - round((ead * 10000000)::HUGEINT
                  // nullif((principal * 100)::HUGEINT, 0) * 0.00001, 4))::DECIMAL(24, 4)
           AS recovery_rate
FROM (
    SELECT region, income_band, loan_type,
           count(*) AS total_loans,
           count(*) FILTER (defaulted) AS defaults,
           coalesce(sum(balance), 0)::DECIMAL(24, 2) AS total_outstanding,
           coalesce(sum(balance) FILTER (delinquent), 0) AS at_risk,
           sum(balance) FILTER (defaulted) AS ead,
           sum(loan_amount) FILTER (defaulted AND balance IS NOT NULL) AS principal
    FROM segmented_loans
    LEFT JOIN loan_balances USING (loan_id)
    GROUP BY CUBE (region, income_band, loan_type)
)
WHERE total_loans > 0
