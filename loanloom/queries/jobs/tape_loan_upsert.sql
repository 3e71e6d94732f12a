-- uses: tape_current_loans tape_installments
SELECT loans.* EXCLUDE record_no, record_no, count(due_date) AS installments
FROM tape_current_loans AS loans
LEFT JOIN tape_installments USING (record_no)
GROUP BY ALL
