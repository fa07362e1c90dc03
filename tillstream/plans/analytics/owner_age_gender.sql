SELECT age_levels, gender, count(amount) AS amount_count,
       sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_transactions
FROM trans_history
JOIN (SELECT DISTINCT account_id, client_id FROM dispositions WHERE type = 'OWNER') USING (account_id)
JOIN bank_clients USING (client_id)
GROUP BY ALL
