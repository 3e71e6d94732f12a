-- uses: model_features
SELECT loan_id, feature, coalesce(number, 0)::DOUBLE AS value
FROM model_features
UNPIVOT INCLUDE NULLS (number FOR feature IN (loan_amount, interest_rate, term_months, age, income))
UNION ALL
SELECT loan_id, category || '_' || level, 1
FROM model_features
UNPIVOT (level FOR category IN (income_band, employment_type))
QUALIFY level > min(level) OVER (PARTITION BY category)
