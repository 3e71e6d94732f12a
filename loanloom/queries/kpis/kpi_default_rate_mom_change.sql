-- uses: kpi_default_rate_by_month
SELECT origination_month,
       default_rate,
       lag(default_rate) OVER months AS prev_month_default_rate,
       (default_rate - prev_month_default_rate)::DECIMAL(5, 4) AS mom_change,
       lead(default_rate) OVER months AS next_month_default_rate
FROM kpi_default_rate_by_month
WINDOW months AS (ORDER BY origination_month NULLS FIRST)
