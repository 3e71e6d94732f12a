-- uses: kpi_vintage_analysis
SELECT * EXCLUDE months_on_book,
       rank() OVER (ORDER BY cohort_default_rate DESC) AS worst_cohort_rank
FROM kpi_vintage_analysis
WHERE months_on_book = 6
