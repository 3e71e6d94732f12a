-- uses: judged_messages
SELECT * EXCLUDE (message_id, posted_at, reason), message_id
FROM judged_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY posted_at DESC, message_id DESC) = 1
