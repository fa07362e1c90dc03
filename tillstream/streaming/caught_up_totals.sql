-- uses: transactions
SELECT operation, count(*) FILTER (NOT is_new) AS history_count, count(*) FILTER (is_new) AS new_count,
       sum(amount)::DECIMAL(28, 2) AS total
FROM (SELECT nullif(nullif(operation, ''), 'NaN') AS operation, amount, false AS is_new FROM trans_history
      UNION ALL
      SELECT operation, amount, true FROM transactions ANTI JOIN trans_history USING (trans_id)
      WHERE trans_id IS NOT NULL QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY trans_id))
GROUP BY ALL
