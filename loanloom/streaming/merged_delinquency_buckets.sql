-- uses: ledger_upsert dpd_buckets
WITH installments AS (
    SELECT coalesce(bucket, '90+ DPD') AS dpd_bucket, coalesce(amount_due, 0) AS amount_due
    FROM ledger_upsert
    LEFT JOIN dpd_buckets ON coalesce(days_late, 0) BETWEEN from_days AND to_days
)
SELECT dpd_bucket,
       count(*) AS installment_count,
       sum(amount_due)::DECIMAL(24, 2) AS total_amount_due,
       round(100000 * installment_count // (SELECT count(*) FROM installments) * 0.00001, 4)
           ::DECIMAL(5, 4) AS pct_of_installments
FROM installments
GROUP BY dpd_bucket
