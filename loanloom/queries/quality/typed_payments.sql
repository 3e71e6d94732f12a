SELECT CASE WHEN raw.payment_id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.payment_id, '.', 1) AS BIGINT) END AS payment_id,
       CASE WHEN raw.loan_id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.loan_id, '.', 1) AS BIGINT) END AS loan_id,
       CASE WHEN raw.due_date SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(raw.due_date AS DATE) END AS due_date,
       CASE WHEN raw.paid_date SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(raw.paid_date AS DATE) END AS paid_date,
       CASE WHEN raw.amount_due SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(raw.amount_due AS DECIMAL(12, 2)) END AS amount_due,
       CASE WHEN raw.amount_paid SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(raw.amount_paid AS DECIMAL(12, 2)) END AS amount_paid,
       CASE WHEN raw.days_late SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.days_late, '.', 1) AS INT) END AS days_late,
       if(length(raw.status) BETWEEN 1 AND 20, raw.status, NULL) AS status,
       raw
FROM raw_payments AS raw
