-- uses: winning_lines
WITH winners AS (
  SELECT client_id, district_id, gender, age, age_levels FROM winning_lines WHERE table_name = 'bank_clients'
)
SELECT w.*, CASE WHEN c.client_id IS NULL THEN 'inserted'
                 WHEN (w.district_id, w.gender, w.age, w.age_levels)
                      IS DISTINCT FROM (c.district_id, c.gender, c.age, c.age_levels) THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN bank_clients c ON c.client_id = w.client_id
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM bank_clients ANTI JOIN winners USING (client_id)
