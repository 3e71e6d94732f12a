-- uses: tape_read tape_parsed
SELECT record_no, source_file, fault[1] AS column_name,
       if(fault[2] IS NULL, 'missing', 'unreadable') AS reason, fault[3] AS raw_value
FROM (
    SELECT record_no, raw.source_file,
           CASE WHEN p.id IS NULL THEN ['id', t.id, raw.id]
                WHEN p.member_id IS NULL THEN ['member_id', t.member_id, raw.member_id]
                WHEN p.loan_amnt IS NULL THEN ['loan_amnt', t.loan_amnt, raw.loan_amnt]
                WHEN p.term_months IS NULL THEN ['term', t.term, raw.term]
                WHEN p.issue_d IS NULL THEN ['issue_d', t.issue_d, raw.issue_d]
                WHEN p.int_rate IS NULL AND t.int_rate IS NOT NULL
                    THEN ['int_rate', t.int_rate, raw.int_rate]
           END AS fault
    FROM loan_tape AS raw
    JOIN tape_read AS t USING (record_no)
    JOIN tape_parsed AS p USING (record_no)
)
WHERE fault IS NOT NULL
