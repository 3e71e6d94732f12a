-- uses: stg_payments
SELECT loan_id, sum(amount_due) - sum(amount_paid) AS balance, bool_or(days_late <> 0) AS delinquent
FROM stg_payments
GROUP BY ALL
