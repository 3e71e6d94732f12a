SELECT record_no,
       CASE WHEN COLUMNS(* EXCLUDE record_no)
                 NOT IN ('', 'n/a', 'N/A', 'NA', 'None', 'NULL', 'null', 'NaN', 'nan')
            THEN COLUMNS(* EXCLUDE record_no) END
FROM (
    SELECT record_no, id, member_id, loan_amnt, term, int_rate, installment, issue_d, loan_status,
           purpose, annual_inc, emp_length, addr_state, last_pymnt_d
    FROM loan_tape
)
