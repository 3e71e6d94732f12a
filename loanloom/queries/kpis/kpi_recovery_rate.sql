-- uses: kpi_ead_lgd
SELECT (1 - round((sum(ead) * 10000000)::HUGEINT
                  // nullif((sum(loan_amount) * 100)::HUGEINT, 0) * 0.00001, 4))::DECIMAL(24, 4)
           AS recovery_rate
FROM kpi_ead_lgd
