-- uses: transactions
WITH marked AS (
  SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY account_id ORDER BY timestamp)
            > 300000000 AS after_pause
  FROM transactions WHERE account_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY timestamp) AS session_no
  FROM marked
)
SELECT account_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS message_count, sum(amount)::DECIMAL(28, 2) AS transaction_amount
FROM numbered GROUP BY account_id, session_no
