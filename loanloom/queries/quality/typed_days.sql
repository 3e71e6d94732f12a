SELECT CASE WHEN raw.date_key SIMILAR TO '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(raw.date_key AS DATE) END AS date_key,
       CASE WHEN raw.day_num SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.day_num, '.', 1) AS INT) END AS day_num,
       CASE WHEN raw.month_num SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.month_num, '.', 1) AS INT) END AS month_num,
       if(length(raw.month_name) BETWEEN 1 AND 10, raw.month_name, NULL) AS month_name,
       CASE WHEN raw.quarter_num SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.quarter_num, '.', 1) AS INT) END AS quarter_num,
       CASE WHEN raw.year_num SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(raw.year_num, '.', 1) AS INT) END AS year_num,
       if(length(raw.fiscal_period) BETWEEN 1 AND 10, raw.fiscal_period, NULL) AS fiscal_period,
       raw
FROM raw_date AS raw
