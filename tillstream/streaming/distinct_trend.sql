-- uses: transactions
SELECT transaction_year, transaction_month, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS transaction_amount, sum(sent - 1)::BIGINT AS repeats_dropped
FROM (SELECT *, count(*) OVER (PARTITION BY trans_id) AS sent
      FROM transactions WHERE trans_id IS NOT NULL
      QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY trans_id))
GROUP BY ALL
