-- uses: segmented_loans loan_balances
SELECT customer_id, region, income_band, sum(balance)::DECIMAL(24, 2) AS total_ead,
       rank() OVER (ORDER BY total_ead DESC) AS risk_rank
FROM segmented_loans
JOIN loan_balances USING (loan_id)
WHERE defaulted
GROUP BY customer_id, region, income_band
