-- uses: tape_read
SELECT record_no,
       CASE WHEN t.id SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(t.id, '.', 1) AS BIGINT) END AS id,
       CASE WHEN borrower SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(borrower, '.', 1) AS BIGINT) END AS member_id,
       CASE WHEN t.loan_amnt SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(t.loan_amnt AS DECIMAL(14, 2)) END AS loan_amnt,
       try_cast(regexp_extract(term, '[0-9]+') AS INTEGER) AS term_months,
       CASE WHEN rate SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(rate AS DECIMAL(5, 2)) END AS int_rate,
       CASE WHEN t.installment SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(t.installment AS DECIMAL(12, 2)) END AS installment,
       CASE WHEN t.issue_d SIMILAR TO '[A-Za-z]{3}-[0-9]{2}'
            THEN try_strptime(t.issue_d, '%b-%y')::DATE END AS issue_d,
       CASE WHEN t.last_pymnt_d SIMILAR TO '[A-Za-z]{3}-[0-9]{2}'
            THEN try_strptime(t.last_pymnt_d, '%b-%y')::DATE END AS last_pymnt_d,
       loan_status,
       if(loan_status IN ('Charged Off', 'Default'), 'DEFAULTED', 'ACTIVE') AS loan_status_clean,
       purpose,
       CASE WHEN t.annual_inc SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *'
            THEN try_cast(t.annual_inc AS DECIMAL(12, 2)) END AS annual_inc,
       emp_length,
       addr_state
FROM (
    SELECT *, coalesce(member_id, id) AS borrower, replace(int_rate, '%', '') AS rate
    FROM tape_read
) AS t
