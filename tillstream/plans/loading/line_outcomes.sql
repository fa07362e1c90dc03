-- What becomes of each dimension line when sound lines are loaded one by one.
-- uses: parsed_lines, stored_keys
WITH judged AS (
  SELECT parsed_lines.*,
         CASE WHEN reason IS NOT NULL THEN 'invalid'
              WHEN is_stored OR row_number() OVER (PARTITION BY table_name, row_id, reason
                                                   ORDER BY delivered_at, delivery_id, line_no) > 1
                THEN 'duplicate' END AS verdict
  FROM parsed_lines LEFT JOIN (SELECT *, true AS is_stored FROM stored_keys) USING (table_name, row_id)
  WHERE table_name <> 'trans_history'
), fresh AS (SELECT * FROM judged WHERE verdict IS NULL),
district_ids AS (
  SELECT district_id FROM districts UNION SELECT row_id FROM fresh WHERE table_name = 'districts'
), in_district AS (SELECT * FROM fresh WHERE district_id IS NULL OR district_id IN (FROM district_ids)),
account_ids AS (
  SELECT account_id FROM accounts UNION SELECT row_id FROM in_district WHERE table_name = 'accounts'
), client_ids AS (
  SELECT client_id FROM bank_clients UNION SELECT row_id FROM in_district WHERE table_name = 'bank_clients'
), on_account AS (
  SELECT * FROM fresh WHERE (account_id IS NULL OR account_id IN (FROM account_ids))
                        AND (client_id IS NULL OR client_id IN (FROM client_ids))
), disp_ids AS (
  SELECT disp_id FROM dispositions UNION SELECT row_id FROM on_account WHERE table_name = 'dispositions'
), loaded AS (
  SELECT table_name, row_id FROM in_district WHERE table_name IN ('districts', 'accounts', 'bank_clients')
  UNION ALL SELECT table_name, row_id FROM on_account WHERE table_name IN ('loans', 'dispositions')
  UNION ALL SELECT table_name, row_id FROM fresh
  WHERE table_name = 'cards' AND (disp_id IS NULL OR disp_id IN (FROM disp_ids))
)
SELECT judged.*, coalesce(verdict, fate, 'orphan') AS outcome
FROM judged LEFT JOIN (SELECT *, 'loaded' AS fate FROM loaded) USING (table_name, row_id)
