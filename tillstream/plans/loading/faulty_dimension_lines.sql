-- uses: parsed_lines, stored_keys
WITH lines AS (SELECT * FROM parsed_lines WHERE table_name <> 'trans_history'),
links AS (
  SELECT delivery_id, file_name, line_no, 'districts' AS parent, district_id AS parent_id
  FROM lines WHERE table_name IN ('accounts', 'bank_clients')
  UNION ALL SELECT delivery_id, file_name, line_no, 'accounts', account_id
  FROM lines WHERE table_name IN ('loans', 'dispositions')
  UNION ALL SELECT delivery_id, file_name, line_no, 'bank_clients', client_id
  FROM lines WHERE table_name = 'dispositions'
  UNION ALL SELECT delivery_id, file_name, line_no, 'dispositions', disp_id
  FROM lines WHERE table_name = 'cards'
), orphans AS (
  SELECT DISTINCT k.delivery_id, k.file_name, k.line_no, true AS is_orphan
  FROM links k
  ANTI JOIN stored_keys s ON s.table_name = k.parent AND s.row_id = k.parent_id
  ANTI JOIN lines p ON p.delivery_id = k.delivery_id AND p.table_name = k.parent AND p.row_id = k.parent_id
  WHERE k.parent_id IS NOT NULL
), judged AS (
  SELECT delivery_id, file_name, line_no,
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN is_stored OR count(*) OVER (PARTITION BY table_name, row_id) > 1 THEN 'duplicate_key'
              WHEN is_orphan THEN 'orphan' END AS reason,
         row_id, line
  FROM lines
  LEFT JOIN (SELECT *, true AS is_stored FROM stored_keys) USING (table_name, row_id)
  LEFT JOIN orphans USING (delivery_id, file_name, line_no)
)
SELECT * FROM judged WHERE reason IS NOT NULL
