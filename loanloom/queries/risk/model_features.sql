SELECT loan_id, loan_amount, interest_rate, term_months, age, income, income_band, employment_type,
       CAST(loan_status = 'DEFAULTED' AS INTEGER) AS defaulted
FROM dim_loan
JOIN dim_customer USING (customer_id)
