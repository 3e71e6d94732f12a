-- uses: publish_views
SELECT * FROM publish_views WHERE starts_with(view_name, 'kpi_')
