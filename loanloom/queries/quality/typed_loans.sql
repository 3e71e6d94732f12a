SELECT CASE WHEN raw.loan_id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.loan_id, '.', 1) AS BIGINT) END AS loan_id,
       CASE WHEN raw.customer_id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.customer_id, '.', 1) AS BIGINT) END AS customer_id,
       if(length(raw.loan_type) BETWEEN 1 AND 30, raw.loan_type, NULL) AS loan_type,
       CASE WHEN raw.loan_amount SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(raw.loan_amount AS DECIMAL(14, 2)) END AS loan_amount,
       CASE WHEN raw.interest_rate SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(raw.interest_rate AS DECIMAL(5, 2)) END AS interest_rate,
       CASE WHEN raw.term_months SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.term_months, '.', 1) AS INT) END AS term_months,
       CASE WHEN raw.origination_date SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(raw.origination_date AS DATE) END AS origination_date,
       if(length(raw.loan_status) BETWEEN 1 AND 20, raw.loan_status, NULL) AS loan_status,
       raw
FROM raw_loan AS raw
