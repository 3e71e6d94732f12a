-- uses: stg_payments
SELECT dpd_bucket,
       count(*) AS installment_count,
       sum(amount_due)::DECIMAL(24, 2) AS total_amount_due,
       round(100000 * installment_count // (SELECT count(*) FROM stg_payments) * 0.00001, 4)
           ::DECIMAL(5, 4) AS pct_of_installments
FROM stg_payments
GROUP BY dpd_bucket
