-- uses: dpd_buckets
SELECT fact_payments.* REPLACE (coalesce(amount_due, 0) AS amount_due,
                                coalesce(amount_paid, 0) AS amount_paid,
                                coalesce(days_late, 0) AS days_late,
                                upper(trim(status, ' ')) AS status),
       coalesce(bucket, '90+ DPD') AS dpd_bucket
FROM fact_payments
LEFT JOIN dpd_buckets ON coalesce(days_late, 0) BETWEEN from_days AND to_days
WHERE payment_id IS NOT NULL
