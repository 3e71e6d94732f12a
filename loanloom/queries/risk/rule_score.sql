-- uses: model_features
SELECT loan_id,
       (0.05 + if(income_band IN ('<25k', '25k-50k'), 0.10, 0)
             + if(employment_type IN ('Self-Employed', 'Unemployed'), 0.08, 0)
             + if(age < 28, 0.05, 0)
             + if(interest_rate > 15, 0.06, 0))::DECIMAL(3, 2) AS risk
FROM model_features
