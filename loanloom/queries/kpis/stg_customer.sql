SELECT * REPLACE (coalesce(age, 0) AS age, coalesce(income, 0) AS income,
                  coalesce(income_band, 'Unknown') AS income_band,
                  coalesce(employment_type, 'Unknown') AS employment_type,
                  coalesce(region, 'Unknown') AS region)
FROM dim_customer
WHERE customer_id IS NOT NULL
