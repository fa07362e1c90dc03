-- uses: transactions, account_versions
SELECT v.district_id, count(*) AS message_count, sum(amount)::DECIMAL(28, 2) AS transaction_amount,
       count(*) FILTER (v.district_id IS DISTINCT FROM latest.district_id) AS moved_count
FROM transactions t
JOIN account_versions v ON v.account_id = t.account_id
 AND coalesce(v.valid_from <= t.timestamp, true) AND coalesce(t.timestamp < v.valid_to, true)
JOIN account_versions latest ON latest.account_id = t.account_id AND latest.valid_to IS NULL
GROUP BY ALL
