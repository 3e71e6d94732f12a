-- uses: kpi_default_rate_by_month
SELECT round(100000 * sum(defaults) // sum(loans_originated) * 0.00001, 4)::DECIMAL(5, 4)
           AS default_rate,
       coalesce(sum(loans_originated), 0)::BIGINT AS total_loans,
       sum(defaults)::BIGINT AS defaulted_loans
FROM kpi_default_rate_by_month
