SELECT posted_at::DATE AS posting_date,
       upper(trim(status, ' ')) AS status,
       count(*) AS messages,
       count(*) FILTER (days_late > 0) AS past_due_messages,
       coalesce(sum(amount_due), 0)::DECIMAL(24, 2) AS amount_due,
       coalesce(sum(amount_paid), 0)::DECIMAL(24, 2) AS amount_paid
FROM (SELECT DISTINCT * FROM payment_feed)
GROUP BY ALL
