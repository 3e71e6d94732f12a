-- uses: model_features
WITH population AS (
    SELECT true AS is_loan, * FROM model_features
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_loan, * FROM applicants
),
numbers AS (
    SELECT is_loan, feature, number
    FROM population
    UNPIVOT INCLUDE NULLS
        (number FOR feature IN (loan_amount, interest_rate, term_months, age, income))
),
cuts AS (
    SELECT feature, list(number ORDER BY number) AS sorted,
           list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM numbers
    WHERE is_loan AND number IS NOT NULL
    GROUP BY feature
),
binned AS (
    SELECT is_loan, feature,
           if(number IS NULL, NULL, coalesce(len([p FOR p IN points IF p < number]), 0))::VARCHAR
               AS bin
    FROM numbers
    LEFT JOIN (SELECT feature, points FROM cuts) USING (feature)
    UNION ALL
    SELECT is_loan, feature, bin
    FROM population
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (income_band, employment_type))
),
shares AS (
    SELECT feature,
           count(*) FILTER (NOT is_loan)
               / (SELECT nullif(count(*), 0) FROM population WHERE NOT is_loan) AS a,
           count(*) FILTER (is_loan) / (SELECT nullif(count(*), 0) FROM model_features) AS b
    FROM binned
    GROUP BY feature, bin
)
SELECT names.feature,
       count(shares.feature) AS bins,
       sum((greatest(a, 0.0001) - greatest(b, 0.0001))
           * ln(greatest(a, 0.0001) / greatest(b, 0.0001)))
           FILTER (a + b IS NOT NULL) AS psi
FROM unnest(['loan_amount', 'interest_rate', 'term_months', 'age', 'income', 'income_band',
             'employment_type']) AS names (feature)
LEFT JOIN shares ON shares.feature = names.feature
GROUP BY names.feature
