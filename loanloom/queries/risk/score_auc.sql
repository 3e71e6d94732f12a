-- uses: model_features rule_score
-- The AUC follows from the sum of the defaulted loans' mid-ranks (Mann-Whitney).
WITH ranked AS (
    SELECT score_name, defaulted,
           rank() OVER (PARTITION BY score_name ORDER BY score)
               + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM (FROM model_features JOIN rule_score USING (loan_id) WHERE defaulted IS NOT NULL)
    UNPIVOT (score FOR score_name IN (risk, loan_amount, interest_rate, term_months, age, income))
)
SELECT score_name,
       count(*) FILTER (defaulted = 1) AS positives,
       count(*) FILTER (defaulted = 0) AS negatives,
       (sum(mid_rank * defaulted) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM unnest(['risk', 'loan_amount', 'interest_rate', 'term_months', 'age', 'income'])
    AS names (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
