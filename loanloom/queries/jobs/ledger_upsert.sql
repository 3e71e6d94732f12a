-- uses: latest_installment_states
SELECT fed.*,
       CASE WHEN held.payment_id IS NULL THEN 'inserted'
            WHEN fed IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged'
       END AS change
FROM (SELECT * EXCLUDE message_id FROM latest_installment_states) AS fed
LEFT JOIN fact_payments AS held ON held.payment_id = fed.payment_id
UNION ALL
SELECT *, 'unchanged'
FROM fact_payments
ANTI JOIN latest_installment_states USING (payment_id)
