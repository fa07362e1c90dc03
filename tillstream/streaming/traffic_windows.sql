-- uses: parsed_messages, transactions
SELECT to_timestamp(floor(epoch(m.timestamp) / 60) * 60) AS window_start, count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count, count(reason) AS rejected_count,
       count(*) FILTER (reason IS NULL AND a.account_id IS NULL) AS unknown_account_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS transaction_amount
FROM parsed_messages m
LEFT JOIN transactions t USING (msg_offset)
LEFT JOIN accounts a ON a.account_id = t.account_id
GROUP BY 1
