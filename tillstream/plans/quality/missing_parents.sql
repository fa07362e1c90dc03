SELECT child_table, child_column, missing_key, count(*) AS child_rows
FROM (
  SELECT 'accounts', 'district_id', district_id FROM accounts ANTI JOIN districts USING (district_id)
  UNION ALL
  SELECT 'bank_clients', 'district_id', district_id FROM bank_clients ANTI JOIN districts USING (district_id)
  UNION ALL
  SELECT 'loans', 'account_id', account_id FROM loans ANTI JOIN accounts USING (account_id)
  UNION ALL
  SELECT 'dispositions', 'account_id', account_id FROM dispositions ANTI JOIN accounts USING (account_id)
  UNION ALL
  SELECT 'dispositions', 'client_id', client_id FROM dispositions ANTI JOIN bank_clients USING (client_id)
  UNION ALL
  SELECT 'cards', 'disp_id', disp_id FROM cards ANTI JOIN dispositions USING (disp_id)
  UNION ALL
  SELECT 'trans_history', 'account_id', account_id FROM trans_history ANTI JOIN accounts USING (account_id)
) links(child_table, child_column, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
