-- uses: line_outcomes
SELECT disp_id, client_id, account_id, type FROM dispositions
UNION ALL
SELECT disp_id, client_id, account_id, type
FROM line_outcomes WHERE table_name = 'dispositions' AND outcome = 'loaded'
