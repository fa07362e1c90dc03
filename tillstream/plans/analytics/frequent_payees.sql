SELECT bank, account, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS payment_total
FROM trans_history WHERE type = 'debit' AND bank IS NOT NULL AND account IS NOT NULL
GROUP BY bank, account
QUALIFY estimated_count >= payment_total * 0.0015
