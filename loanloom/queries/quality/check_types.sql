-- uses: typed_customers typed_loans typed_days typed_payments
-- Each table gives one row of [blank, unfitting] counts, which is then turned on its side.
SELECT table_name, column_name, counts[1] AS null_values, counts[2] AS bad_values
FROM (
    SELECT 'raw_customer' AS table_name, * FROM (
        SELECT [count(*) - count(nullif(raw.customer_id, '')),
                count(nullif(raw.customer_id, '')) - count(customer_id)] AS customer_id,
               [count(*) - count(nullif(raw.age, '')),
                count(nullif(raw.age, '')) - count(age)] AS age,
               [count(*) - count(nullif(raw.income, '')),
                count(nullif(raw.income, '')) - count(income)] AS income,
               [count(*) - count(nullif(raw.income_band, '')),
                count(nullif(raw.income_band, '')) - count(income_band)] AS income_band,
               [count(*) - count(nullif(raw.employment_type, '')),
                count(nullif(raw.employment_type, '')) - count(employment_type)] AS employment_type,
               [count(*) - count(nullif(raw.region, '')),
                count(nullif(raw.region, '')) - count(region)] AS region,
               [count(*) - count(nullif(raw.signup_date, '')),
                count(nullif(raw.signup_date, '')) - count(signup_date)] AS signup_date
        FROM typed_customers
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_loan' AS table_name, * FROM (
        SELECT [count(*) - count(nullif(raw.loan_id, '')),
                count(nullif(raw.loan_id, '')) - count(loan_id)] AS loan_id,
               [count(*) - count(nullif(raw.customer_id, '')),
                count(nullif(raw.customer_id, '')) - count(customer_id)] AS customer_id,
               [count(*) - count(nullif(raw.loan_type, '')),
                count(nullif(raw.loan_type, '')) - count(loan_type)] AS loan_type,
               [count(*) - count(nullif(raw.loan_amount, '')),
                count(nullif(raw.loan_amount, '')) - count(loan_amount)] AS loan_amount,
               [count(*) - count(nullif(raw.interest_rate, '')),
                count(nullif(raw.interest_rate, '')) - count(interest_rate)] AS interest_rate,
               [count(*) - count(nullif(raw.term_months, '')),
                count(nullif(raw.term_months, '')) - count(term_months)] AS term_months,
               [count(*) - count(nullif(raw.origination_date, '')),
                count(nullif(raw.origination_date, '')) - count(origination_date)]
                   AS origination_date,
               [count(*) - count(nullif(raw.loan_status, '')),
                count(nullif(raw.loan_status, '')) - count(loan_status)] AS loan_status
        FROM typed_loans
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_date' AS table_name, * FROM (
        SELECT [count(*) - count(nullif(raw.date_key, '')),
                count(nullif(raw.date_key, '')) - count(date_key)] AS date_key,
               [count(*) - count(nullif(raw.day_num, '')),
                count(nullif(raw.day_num, '')) - count(day_num)] AS day_num,
               [count(*) - count(nullif(raw.month_num, '')),
                count(nullif(raw.month_num, '')) - count(month_num)] AS month_num,
               [count(*) - count(nullif(raw.month_name, '')),
                count(nullif(raw.month_name, '')) - count(month_name)] AS month_name,
               [count(*) - count(nullif(raw.quarter_num, '')),
                count(nullif(raw.quarter_num, '')) - count(quarter_num)] AS quarter_num,
               [count(*) - count(nullif(raw.year_num, '')),
                count(nullif(raw.year_num, '')) - count(year_num)] AS year_num,
               [count(*) - count(nullif(raw.fiscal_period, '')),
                count(nullif(raw.fiscal_period, '')) - count(fiscal_period)] AS fiscal_period
        FROM typed_days
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments' AS table_name, * FROM (
        SELECT [count(*) - count(nullif(raw.payment_id, '')),
                count(nullif(raw.payment_id, '')) - count(payment_id)] AS payment_id,
               [count(*) - count(nullif(raw.loan_id, '')),
                count(nullif(raw.loan_id, '')) - count(loan_id)] AS loan_id,
               [count(*) - count(nullif(raw.due_date, '')),
                count(nullif(raw.due_date, '')) - count(due_date)] AS due_date,
               [count(*) - count(nullif(raw.paid_date, '')),
                count(nullif(raw.paid_date, '')) - count(paid_date)] AS paid_date,
               [count(*) - count(nullif(raw.amount_due, '')),
                count(nullif(raw.amount_due, '')) - count(amount_due)] AS amount_due,
               [count(*) - count(nullif(raw.amount_paid, '')),
                count(nullif(raw.amount_paid, '')) - count(amount_paid)] AS amount_paid,
               [count(*) - count(nullif(raw.days_late, '')),
                count(nullif(raw.days_late, '')) - count(days_late)] AS days_late,
               [count(*) - count(nullif(raw.status, '')),
                count(nullif(raw.status, '')) - count(status)] AS status
        FROM typed_payments
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
