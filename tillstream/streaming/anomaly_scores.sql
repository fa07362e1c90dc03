-- uses: transactions
WITH profiles AS (
  SELECT account_id, operation, grouping(account_id) = 1 AS pooled,
         avg(ln(amount)) AS mean, stddev_pop(ln(amount)) AS spread
  FROM trans_history WHERE amount > 0
  GROUP BY GROUPING SETS ((account_id, operation), (operation))
  HAVING count(*) >= 10 AND count(DISTINCT amount) >= 2
)
SELECT msg_offset, t.account_id, amount,
       CASE WHEN a.mean IS NOT NULL THEN 'account' WHEN o.mean IS NOT NULL THEN 'operation'
            ELSE 'none' END AS profile,
       (ln(amount) - coalesce(a.mean, o.mean)) / coalesce(a.spread, o.spread) AS score
FROM transactions t
LEFT JOIN profiles a ON a.account_id = t.account_id AND a.operation IS NOT DISTINCT FROM t.operation
LEFT JOIN profiles o ON o.pooled AND o.operation IS NOT DISTINCT FROM t.operation
WHERE amount > 0
