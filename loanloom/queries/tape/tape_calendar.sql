-- uses: tape_clean
SELECT d::DATE AS date_key, day(d)::INT AS day_num, month(d)::INT AS month_num,
       strftime(d, '%b') AS month_name, quarter(d)::INT AS quarter_num, year(d)::INT AS year_num,
       'FY' || year(d) || '-Q' || quarter(d) AS fiscal_period
FROM (
    SELECT unnest(generate_series(min(issue_d), DATE '2016-01-01', INTERVAL 1 DAY)) AS d
    FROM tape_clean
)
