-- uses: stg_payments
WITH billed AS (
    SELECT fiscal_period,
           count(payment_id) AS installments,
           coalesce(sum(amount_due), 0)::DECIMAL(24, 2) AS amount_due,
           coalesce(sum(amount_paid), 0)::DECIMAL(24, 2) AS amount_paid
    FROM dim_date
    LEFT JOIN stg_payments ON due_date = date_key
    GROUP BY ALL
),
received AS (
    SELECT fiscal_period, coalesce(sum(amount_paid), 0)::DECIMAL(24, 2) AS cash_received
    FROM dim_date
    LEFT JOIN stg_payments ON paid_date = date_key
    GROUP BY ALL
)
SELECT billed.*,
       round((amount_paid * 10000000)::HUGEINT
             // nullif((amount_due * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4)
           AS collection_rate,
       cash_received
FROM billed
JOIN received USING (fiscal_period)
