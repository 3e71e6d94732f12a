-- uses: stg_payments dpd_buckets
WITH month_ends AS (
    SELECT last_day(DATE '2021-01-01' + to_months(n::INT)) AS month_end FROM range(53) AS t (n)
),
open_loans AS (
    SELECT month_end, loan_id, month_end - min(due_date) AS days, sum(unpaid) AS owed
    FROM (
        SELECT *, amount_due - if(paid_date <= month_end, amount_paid, 0) AS unpaid
        FROM stg_payments
        JOIN month_ends ON due_date < month_end
    )
    WHERE loan_id IS NOT NULL AND unpaid > 0
    GROUP BY month_end, loan_id
)
SELECT month_end, coalesce(bucket, '90+ DPD') AS dpd_bucket, count(*) AS loans,
       sum(owed)::DECIMAL(24, 2) AS arrears
FROM open_loans
LEFT JOIN dpd_buckets ON days BETWEEN from_days AND to_days
GROUP BY ALL
