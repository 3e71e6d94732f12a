WITH cells AS (
    -- The extra row without a key keeps the columns of an empty table in the result.
    SELECT 'dim_customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (FROM dim_customer UNION ALL BY NAME SELECT NULL AS age))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_loan', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (FROM dim_loan UNION ALL BY NAME SELECT NULL AS loan_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (FROM fact_payments UNION ALL BY NAME SELECT NULL AS status))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT *,
           if(column_name IN ('age', 'income', 'loan_amount', 'interest_rate', 'term_months',
                              'amount_due', 'amount_paid', 'days_late'),
              try_cast(cell AS DOUBLE), NULL) AS measure
    FROM cells
)
SELECT table_name, column_name, count(*) - 1 AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value,
       avg(measure) AS mean_value, stddev_pop(measure) AS stddev_value
FROM measured
GROUP BY table_name, column_name
