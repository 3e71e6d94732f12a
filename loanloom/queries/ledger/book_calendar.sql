SELECT d::DATE AS date_key, day(d)::INT AS day_num, month(d)::INT AS month_num,
       strftime(d, '%b') AS month_name, quarter(d)::INT AS quarter_num, year(d)::INT AS year_num,
       'FY' || year(d) || '-Q' || quarter(d) AS fiscal_period
FROM (
    SELECT unnest(generate_series(make_date(year(min(used)), 1, 1),
                                  make_date(year(max(used)), 12, 31), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT origination_date AS used FROM dim_loan
        UNION ALL SELECT unnest([due_date, paid_date]) FROM fact_payments
    )
)
