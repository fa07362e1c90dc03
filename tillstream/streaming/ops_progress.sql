-- uses: transactions
SELECT operation, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, sum(amount)::DOUBLE AS total
FROM transactions GROUP BY ALL
