-- uses: tape_clean tape_installments
SELECT record_no,
       tape_clean.id AS loan_id,
       coalesce(paid, 0)::DECIMAL(24, 2) AS estimated_paid,
       CASE WHEN total_pymnt SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(total_pymnt AS DECIMAL(14, 2)) END AS reported_paid,
       (estimated_paid - reported_paid)::DECIMAL(24, 2) AS difference,
       round((difference * 10000000)::HUGEINT
             // nullif((reported_paid * 100)::HUGEINT, 0) * 0.00001, 4)::DECIMAL(24, 4)
           AS difference_ratio
FROM tape_clean
JOIN loan_tape USING (record_no)
LEFT JOIN (SELECT record_no, sum(amount_paid) AS paid FROM tape_installments GROUP BY ALL)
    USING (record_no)
