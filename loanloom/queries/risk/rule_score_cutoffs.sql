-- uses: model_features rule_score
WITH scored AS (
    SELECT risk, defaulted
    FROM rule_score
    JOIN model_features USING (loan_id)
    WHERE defaulted IS NOT NULL
)
SELECT cutoff,
       count(*) FILTER (risk >= cutoff AND defaulted = 1) AS tp,
       count(*) FILTER (risk >= cutoff AND defaulted = 0) AS fp,
       count(*) FILTER (risk < cutoff AND defaulted = 1) AS fn,
       count(*) FILTER (risk < cutoff AND defaulted = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS false_positive_rate,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT *, unnest((SELECT list(DISTINCT risk) FROM scored)) AS cutoff FROM scored)
GROUP BY cutoff
