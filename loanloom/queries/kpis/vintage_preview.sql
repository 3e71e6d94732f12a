-- uses: kpi_vintage_analysis
SELECT *
FROM kpi_vintage_analysis
ORDER BY vintage_month NULLS FIRST, months_on_book NULLS FIRST
LIMIT 20
