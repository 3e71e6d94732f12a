-- uses: tape_clean
SELECT member_id AS customer_id,
       NULL::INTEGER AS age,
       annual_inc AS income,
       CASE WHEN annual_inc >= 100000 THEN '100k+'
            WHEN annual_inc >= 75000 THEN '75k-100k'
            WHEN annual_inc >= 50000 THEN '50k-75k'
            WHEN annual_inc >= 25000 THEN '25k-50k'
            WHEN annual_inc IS NOT NULL THEN '<25k'
            ELSE 'Unknown'
       END AS income_band,
       coalesce(emp_length, 'Unknown') AS employment_type,
       coalesce(census.region, 'Unknown') AS region,
       issue_d AS signup_date
FROM tape_clean
LEFT JOIN (
    -- The four US Census regions, with the postal codes of their states and of DC.
    SELECT region, unnest(string_split(states, ' ')) AS addr_state
    FROM (VALUES ('Northeast', 'CT MA ME NH NJ NY PA RI VT'),
                 ('Midwest', 'IA IL IN KS MI MN MO ND NE OH SD WI'),
                 ('South', 'AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV'),
                 ('West', 'AK AZ CA CO HI ID MT NM NV OR UT WA WY')) AS regions (region, states)
) AS census USING (addr_state)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY issue_d, id, record_no) = 1
