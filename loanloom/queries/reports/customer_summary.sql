-- uses: stg_loan stg_payments
WITH borrowing AS (
    SELECT customer_id,
           count(loan_id) AS loans,
           count(*) FILTER (loan_status = 'DEFAULTED') AS defaulted_loans,
           coalesce(sum(loan_amount), 0)::DECIMAL(24, 2) AS principal
    FROM dim_customer
    LEFT JOIN stg_loan USING (customer_id)
    GROUP BY ALL
),
paying AS (
    SELECT customer_id,
           count(payment_id) AS installments,
           count(*) FILTER (days_late > 0) AS late_installments,
           coalesce(sum(amount_due - amount_paid), 0)::DECIMAL(24, 2) AS outstanding,
           max(days_late) AS worst_days_late,
           max(paid_date) AS last_paid_date
    FROM dim_customer
    LEFT JOIN stg_loan USING (customer_id)
    LEFT JOIN stg_payments USING (loan_id)
    GROUP BY ALL
)
SELECT * FROM borrowing JOIN paying USING (customer_id)
