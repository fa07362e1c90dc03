-- uses: winning_lines
WITH winners AS (
  SELECT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account
  FROM winning_lines WHERE table_name = 'trans_history'
)
SELECT *, CASE WHEN trans_id IN (SELECT trans_id FROM trans_history) THEN 'replaced'
               ELSE 'inserted' END AS action
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM trans_history ANTI JOIN winners USING (trans_id)
