-- uses: judged_payments
SELECT * EXCLUDE verdict FROM judged_payments WHERE verdict = 'loaded'
