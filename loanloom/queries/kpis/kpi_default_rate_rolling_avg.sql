-- uses: kpi_default_rate_by_month
SELECT origination_month,
       default_rate,
       round((100000 * sum(default_rate) OVER recent)::BIGINT // count(*) OVER recent * 0.00001, 4)
           ::DECIMAL(5, 4) AS rolling_3mo_avg_default_rate
FROM kpi_default_rate_by_month
WINDOW recent AS (ORDER BY origination_month NULLS FIRST ROWS 2 PRECEDING)
