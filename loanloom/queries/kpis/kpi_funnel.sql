-- uses: kpi_default_rate_by_segment
SELECT * RENAME (total_loans AS loans_approved, defaults AS loans_defaulted)
FROM kpi_default_rate_by_segment
