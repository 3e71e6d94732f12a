-- uses: kpi_top_risky_customers
SELECT customer_id, region, total_ead, region_rank,
       round((total_ead * 10000000)::HUGEINT
             // nullif((region_ead * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4) AS region_share
FROM (
    SELECT *,
           rank() OVER (PARTITION BY region ORDER BY total_ead DESC) AS region_rank,
           sum(total_ead) OVER (PARTITION BY region) AS region_ead
    FROM kpi_top_risky_customers
)
WHERE region_rank <= 10
