-- uses: loan_balances
SELECT round((balance_at_risk * 10000000)::HUGEINT
             // nullif((total_outstanding * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4)
           AS portfolio_at_risk_ratio,
       *
FROM (
    SELECT sum(balance * delinquent::INT)::DECIMAL(24, 2) AS balance_at_risk,
           sum(balance)::DECIMAL(24, 2) AS total_outstanding
    FROM loan_balances
)
