-- uses: tape_installments
SELECT record_no, due_date, loan_id, amount_due, amount_paid, days_late, status,
       if(due_date > DATE '2015-12-01', 'inserted', 'aged') AS change
FROM tape_installments
WHERE change = 'inserted' OR status = 'DEFAULTED'
