SELECT CASE WHEN raw.customer_id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.customer_id, '.', 1) AS BIGINT) END AS customer_id,
       CASE WHEN raw.age SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.age, '.', 1) AS INT) END AS age,
       CASE WHEN raw.income SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(raw.income AS DECIMAL(12, 2)) END AS income,
       if(length(raw.income_band) BETWEEN 1 AND 20, raw.income_band, NULL) AS income_band,
       if(length(raw.employment_type) BETWEEN 1 AND 30, raw.employment_type, NULL)
           AS employment_type,
       if(length(raw.region) BETWEEN 1 AND 30, raw.region, NULL) AS region,
       CASE WHEN raw.signup_date SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(raw.signup_date AS DATE) END AS signup_date,
       raw
FROM raw_customer AS raw
