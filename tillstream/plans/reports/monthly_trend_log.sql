-- uses: transactions
SELECT batch_id, transaction_month, (sum(ids) OVER so_far)::BIGINT AS transaction_count,
       (sum(amount) OVER so_far)::DOUBLE AS transaction_amount
FROM (SELECT floor(epoch(timestamp) / 10)::BIGINT AS batch_id, transaction_month,
             count(trans_id) AS ids, sum(amount) AS amount
      FROM transactions GROUP BY ALL)
WINDOW so_far AS (PARTITION BY transaction_month ORDER BY batch_id)
