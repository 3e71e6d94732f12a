-- uses: tape_loans
SELECT * FROM tape_loans QUALIFY record_no = max(record_no) OVER (PARTITION BY loan_id)
