-- uses: judged_messages
SELECT message_id,
       payment_id,
       CASE WHEN payment_id IN (SELECT payment_id FROM fact_payments) THEN 'already_stored'
            WHEN reason IS NOT NULL THEN reason
            WHEN message_id > min(message_id) OVER (PARTITION BY payment_id, reason)
                THEN 'repeated_key'
            ELSE 'appended'
       END AS outcome
FROM judged_messages
