-- uses: tape_loans tape_installments dpd_buckets
WITH delivered AS (
    SELECT DATE '2016-01-01' AS as_of, record_no FROM loan_tape
    UNION ALL
    SELECT DATE '2015-12-01', record_no
    FROM loan_tape
    WHERE source_file != (SELECT arg_max(source_file, record_no) FROM loan_tape)
),
newest AS (
    SELECT as_of, record_no
    FROM delivered JOIN tape_loans USING (record_no)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY as_of, loan_id)
),
due AS (
    SELECT as_of, amount_due, if(status = 'DEFAULTED', as_of - due_date, days_late) AS days,
           count(*) OVER (PARTITION BY as_of) AS installments
    FROM newest JOIN tape_installments USING (record_no)
    WHERE due_date <= as_of
)
SELECT as_of,
       coalesce(bucket, '90+ DPD') AS dpd_bucket,
       count(*) AS installment_count,
       sum(amount_due)::DECIMAL(24, 2) AS total_amount_due,
       round(100000 * installment_count // installments * 0.00001, 4)::DECIMAL(5, 4)
           AS pct_of_installments
FROM due LEFT JOIN dpd_buckets ON days BETWEEN from_days AND to_days
GROUP BY as_of, dpd_bucket, installments
